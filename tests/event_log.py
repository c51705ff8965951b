"""Helpers for inspecting executed plans and task metrics in the Spark event log."""

import json
import re
from pathlib import Path

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class EventLog:
    """Reader for the session events logged after this object is created."""

    def __init__(self, spark):
        self.spark = spark
        log_dir = Path(spark.conf.get("spark.eventLog.dir"))
        [self.path] = log_dir.glob(f"{spark.sparkContext.applicationId}*")
        self.start = self._size()

    def plans_by_tags(self):
        """Return the job tags and final physical plan of each execution."""
        tags, plans = {}, {}
        for event in self._mentioning("sparkPlanInfo"):
            tags.setdefault(event["executionId"], event.get("jobTags", []))
            plans[event["executionId"]] = event["sparkPlanInfo"]
        return list(zip(tags.values(), plans.values()))

    def plans(self):
        return [plan for _, plan in self.plans_by_tags()]

    def most_rows_in_a_task(self):
        """Return the maximum number of shuffle records read by a single task."""
        return max(self._rows_by_task())

    def shuffled_rows(self):
        return sum(self._rows_by_task())

    def shuffled_bytes(self):
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def _rows_by_task(self):
        return (
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def _tasks(self):
        return (event["Task Metrics"] for event in self._mentioning('"Task Metrics"'))

    def _mentioning(self, substring):
        with self.path.open("rb") as log:
            log.seek(self.start)
            lines = log.read(self._size() - self.start).splitlines()
        return (json.loads(line) for line in lines if substring.encode() in line)

    def _size(self):
        self.spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        return self.path.stat().st_size


def plan_nodes(plans):
    """Yield every operator in the given physical plans, depth first."""
    for plan in plans:
        yield plan
        yield from plan_nodes(plan["children"])


def assert_plans_scale(plans):
    """Fail on cross joins, row-wise Python UDFs or single-partition shuffles, except of totals."""
    assert plans
    for node in plan_nodes(plans):
        assert node["nodeName"] not in UNSCALABLE_OPERATORS
        if node["simpleString"].startswith("Exchange SinglePartition"):
            descendants = (
                child["simpleString"] for child in plan_nodes(node["children"])
            )
            source = next(
                text for text in descendants if not text.startswith("WholeStageCodegen")
            )
            assert re.match(r"\w*Aggregate\(keys?=\[\]", source)
