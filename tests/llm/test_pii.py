"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sha256,
    write_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.pii import detect_pii, redact
from weirhouse.llm.queries import personal_data

BASE_COLUMNS = "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number):
    products = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, products)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def build_expected_report(doc_id, text):
    search_text = text if text and re.search("[0-9@]", text) else ""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, search_text)
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES),
        sha256(serialized_spans),
    )


def detect_spans(spark, *texts):
    rows = (
        detect_pii(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (pii_type, texts[doc_id][start:end], score)
            for pii_type, start, end, score in spans
        ]
        for doc_id, spans in rows
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = *"a_@.- +(7😀٣", "b.c", "@d.e", "0255.", "256.", "1.2", "4111111111111111"
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(2000)]
    rows += [
        (2000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 +1 (202) 555-0100"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(
        tmp_path,
        documents=add_conflicting_columns(
            create_documents_df(spark, rows), "spans kind"
        ),
    )
    assert_rows(
        personal_data(spark, data_dir).select(*BASE_COLUMNS),
        [build_expected_report(*row) for row in rows],
    )


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    expected = [
        build_expected_report(row["doc_id"], row["text"])
        for row in read_source_rows(sample_dir, "documents")
    ]
    assert_rows(personal_data(spark, sample_dir).select(*BASE_COLUMNS), expected)


def test_validation_rejects_invalid_cards_ibans_and_placeholder_secrets(spark):
    assert detect_spans(
        spark,
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32",
        "GB83 WEST 1234 5698 7654 32",
        'token = "3f9a0c71d2e84b6655aa"',
        'token = "xxxxxxxxxxxxxxxxxxx1"',
    ) == [
        [("card", "4111 1111 1111 1111", 0.7)],
        [],
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        [],
        [("secret", "3f9a0c71d2e84b6655aa", 0.7)],
        [],
    ]


def test_only_nearby_context_words_adjust_the_score(spark):
    texts = (
        "at 10.0.0.1",
        "Server 10.0.0.1",
        "release 10.0.0.1",
        "server" + " and" * 20 + " 10.0.0.1",
    )
    assert [spans[0][2] for spans in detect_spans(spark, *texts)] == [
        0.7,
        1.0,
        0.4,
        0.7,
    ]


def test_long_non_matching_sequences_are_scanned_in_linear_time(spark):
    text = (
        "a" * 1_000_000
        + " "
        + "1" * 1_000_000
        + " x "
        + "0" * 5000
        + ".1.2.3 me@example.com"
    )
    assert [pii_type for pii_type, _, _ in detect_spans(spark, text)[0]] == [
        "ip",
        "email",
    ]


def test_redacts_only_high_confidence_spans(spark):
    cases = [
        ("é me@example.com, +1 202 555 0100.", "é <EMAIL>, <PHONE>."),
        ("4111111111111111@example.com!", "<EMAIL>!"),
        ("release 1.2.3.4", "release 1.2.3.4"),
        ("SSN 078-05-1120", "SSN <SSN>"),
        ("078-05-1120", "078-05-1120"),
        ("call (202) 555-0100", "call <LOCAL_PHONE>"),
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(text for text, _ in cases), *EDGE_CASE_ROWS]
    )
    expected = [*enumerate(text for _, text in cases), *EDGE_CASE_ROWS]
    assert_rows(
        redact(add_conflicting_columns(docs_df, "spans")),
        [(*row, "other") for row in expected],
    )


def test_redacts_pii_adjacent_to_other_numbers_and_codes(spark):
    cases = [
        ("4111 1111 1111 1111 12/27", "<EMBEDDED_CARD> 12/27"),
        ("row 2 4111111111111111", "row 2 <EMBEDDED_CARD>"),
        ("5555555555554444 3782-822463-10005", "<EMBEDDED_CARD> <EMBEDDED_CARD>"),
        ("ES91 2100 0418 4502 0005 1332 EUR", "<IBAN> EUR"),
        ("BE68 5390 0754 7034 SEPA", "<IBAN> SEPA"),
        ("from 2001:db8::8a2e:370:7334: refused", "from <IPV6>: refused"),
        ("[2001:db8:0:0:0:0:0:1]:80", "[<IPV6>]:80"),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    assert_rows(redact(docs_df), list(enumerate(text for _, text in cases)))


def test_text_resembling_cards_or_ip_addresses_is_not_redacted(spark):
    texts = (
        "4111 1111 1111 1112 12/27",
        "1999 2000 2001 2002 2003 2004",
        "x[1::2] at 12:30:45",
        "abc::def:add",
    )
    assert_rows(
        redact(create_documents_df(spark, enumerate(texts))), list(enumerate(texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        detect_pii(create_documents_df(spark, [])).collect()
        == redact(create_documents_df(spark, [])).collect()
        == []
    )
