"""Entry point for `python -m nichescout` and `spark-submit`."""

from nichescout.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
