"""Format-preserving pseudonyms. All personal data and keys here are made up for the tests."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

from nichescout.llm.pseudonyms import SECRET_CONFIG_KEY, pseudonymise
from nichescout.llm.queries import pseudonymised_documents
from tests.event_log import plan_nodes
from tests.llm.corpus_helpers import create_documents_df, read_stored_rows

KEY = "a key for the tests"
PII_TYPE_BY_VALUE = {
    "Jane.Roe-7@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "219-09-9999": "social_security",
    "203.0.113.57": "ip_address",
    "+1 (202) 555-0142": "phone",
    "202.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
}


def pseudonymize_texts(spark, texts, key=KEY, undo=False):
    rows = pseudonymise(create_documents_df(spark, texts), key, undo=undo).collect()
    return [row["text"] for row in rows]


def get_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    digits = map(int, reversed(extract_digits(number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    rows = pseudonymise(
        create_documents_df(spark, [f"«{value}»." for value in PII_TYPE_BY_VALUE]), KEY
    ).collect()
    pseudonyms = {
        value: row["text"][1:-2] for value, row in zip(PII_TYPE_BY_VALUE, rows)
    }
    assert [row["replaced"] for row in rows] == [
        [pii_type] for pii_type in PII_TYPE_BY_VALUE.values()
    ]
    for value, pii_type in PII_TYPE_BY_VALUE.items():
        assert pseudonyms[value] != value and get_format_mask(
            pseudonyms[value]
        ) == get_format_mask(value)
        if pii_type == "card":
            assert passes_luhn(pseudonyms[value])
        if pii_type == "iban":
            rearranged = (pseudonyms[value][4:] + pseudonyms[value][:4]).replace(
                " ", ""
            )
            assert (
                int("".join(str(int(character, 36)) for character in rearranged)) % 97
                == 1
            )
    assert all(int(octet) < 256 for octet in pseudonyms["203.0.113.57"].split("."))

    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111-1111-1111-1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0142"]) == "1" + extract_digits(
        pseudonyms["202.555.0142"]
    )
    day = datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert pseudonymize_texts(spark, ["2/29/1984"]) == [
        f"{day.month}/{day.day}/{day.year}"
    ]
    assert pseudonymize_texts(
        spark, ["29 February 1984 or February 29, 1984 at 1984-02-29T10:00"]
    ) == [
        f"{day.day} {day:%B %Y} or {day:%B} {day.day}, {day:%Y} at {day:%Y-%m-%d}T10:00"
    ]
    assert pseudonymize_texts(spark, ["29 Feb 1984, Feb 29, 1984 or 29-02-1984"]) == [
        f"{day.day} {day:%b %Y}, {day:%b} {day.day}, {day:%Y} or {day:%d-%m-%Y}"
    ]


def test_pseudonyms_are_key_dependent_and_reversible(spark):
    text = " and ".join(PII_TYPE_BY_VALUE)
    [first], [second] = pseudonymize_texts(spark, [text]), pseudonymize_texts(
        spark, [text], "another key"
    )
    assert not set(first.split(" and ")) & set(second.split(" and "))
    assert pseudonymize_texts(spark, [first], undo=True) == [text]


def test_pseudonymization_permutes_value_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_049, 9), 73_048]
    ]
    new_addresses, new_dates = map(
        str.split, pseudonymize_texts(spark, map(" ".join, (addresses, dates)))
    )
    assert sorted(new_addresses) == addresses
    assert sum(old == new for old, new in zip(addresses, new_addresses)) < 10
    assert len(set(map(date.fromisoformat, new_dates))) == len(dates)
    assert "1900" < min(new_dates) < max(new_dates) < "2100"


def test_detects_pii_adjacent_to_words_or_numbers(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    cases = [
        (card, "since 2021 {}"),
        (card, "{} 2027."),
        (card, "since 2021 {} 2027"),
        (card, "{0} {0}"),
        (card.replace(" ", "-"), "order 7311 {}"),
        (iban, "to {} 20 euros"),
        (iban, "PAY {} THIS WEEK"),
        ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", "to {} NOW"),
    ]
    pseudonyms = pseudonymize_texts(spark, [value for value, _ in cases])
    assert not {value for value, _ in cases} & set(pseudonyms)
    assert pseudonymize_texts(
        spark, [template.format(value) for value, template in cases]
    ) == [
        template.format(pseudonym)
        for pseudonym, (_, template) in zip(pseudonyms, cases)
    ]
    values = [card, "2025-01-31", card, "1984.roe@example.org"]
    assert pseudonymize_texts(spark, [" ".join(values)]) == [
        " ".join(pseudonymize_texts(spark, values))
    ]


def test_unambiguous_day_first_dates_are_permuted_among_themselves(spark):
    all_dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(73_049))
    sampled_dates = [
        day
        for day in all_dates
        if day.toordinal() % 23 == 0 or f"{day:%d%m}" in ("2902", "3112")
    ]
    originals = [f"{day:%d/%m/%Y}" for day in sampled_dates if day.day > 12]
    [text, padding_variants] = pseudonymize_texts(
        spark, [" ".join(originals), "25/3/1984 25/03/1984"]
    )
    new_dates = [datetime.strptime(value, "%d/%m/%Y") for value in text.split()]
    assert len(set(new_dates)) == len(originals) and all(
        day.day > 12 for day in new_dates
    )
    assert sum(before == after for before, after in zip(originals, text.split())) < 10
    assert pseudonymize_texts(spark, [text], undo=True) == [" ".join(originals)]
    assert (
        len(
            {datetime.strptime(value, "%d/%m/%Y") for value in padding_variants.split()}
        )
        == 1
    )


def test_ipv6_pseudonyms_are_valid_and_reversible(spark):
    originals = [
        "2001:db8:85a3:8d3:1319:8a2e:370:7348",
        "2001:db8::ff00:42:8329",
        "2001:db8::1",
    ]
    pseudonyms = pseudonymize_texts(spark, originals)
    for before, after in zip(originals, pseudonyms):
        assert IPv6Address(after) != IPv6Address(before)
        assert re.sub(r"\w", "0", after) == re.sub(r"\w", "0", before)
    assert pseudonymize_texts(spark, pseudonyms, undo=True) == originals


def test_invalid_pii_candidates_are_unchanged(spark):
    texts = [
        "4111111111111112 and GB83 WEST 1234 5698 7654 32, 666-12-3456, 123-00-4567",
        "256.1.1.1, 1.2.3.4.5, v1.2.3.4, version 2.0, 3.4111111111111111, ab4111111111111111cd",
        "2023-02-29, 1850-01-01, 2100-01-01, 13/13/2020, 31 April 2020, @home, a@b, 100 200 3000",
        "1990 1991 1992 1993 1994, 31/04/2020, 29/02/2023, 25/12/1850, 12:30:45, face::add(1)",
        "d4:1d:8c:d9:8f:00:b2:04:e9:80:09:98:ec:f8:42:7e, 1:2:3:4:5::6:7:8:9",
    ]
    rows = pseudonymise(create_documents_df(spark, texts), KEY).collect()
    assert [(row["text"], row["replaced"]) for row in rows] == [
        (text, []) for text in texts
    ]


def test_edge_case_rows_are_preserved_in_order(spark):
    long_text = "7" * 200_000 + " a." * 100_000 + "@ 10.0.0.1"
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (4, long_text),
    ]
    result_df = pseudonymise(
        create_documents_df(spark, rows, "old", "new", "replaced"), KEY
    )
    [pseudonym] = pseudonymize_texts(spark, ["10.0.0.1"])
    assert result_df.columns == ["doc_id", "text", "old", "new", "replaced"]
    assert list(map(tuple, result_df.collect())) == [
        (
            doc_id,
            text and text.replace("10.0.0.1", pseudonym),
            "extra",
            "extra",
            ["ip_address"] * bool(text),
        )
        for doc_id, text in rows
    ]
    assert pseudonymize_texts(spark, []) == []


def test_replaces_all_pii_in_corpus(spark, sample, event_log):
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, KEY)
    result_df = pseudonymised_documents(session, sample)
    originals = dict(read_stored_rows(sample, "documents", "doc_id", "text"))
    for doc_id, text, n_replaced in result_df.collect():
        pii_values = re.findall(pii_pattern, originals[doc_id])
        for number in [
            value for value in pii_values if value.isdigit() and not passes_luhn(value)
        ]:
            assert number in text
            pii_values.remove(number)
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert re.sub(pii_pattern, "", text) == re.sub(
            pii_pattern, "", originals[doc_id]
        )
    restored_df = pseudonymise(result_df, KEY, undo=True).select("doc_id", "text")
    assert dict(restored_df.collect()) == originals
    node_names = {node["nodeName"] for node in plan_nodes(event_log.plans())}
    assert not [
        name for name in node_names if re.search("Python|Pandas|Arrow|Exchange", name)
    ]
