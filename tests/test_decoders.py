"""Test the gzip, UTF-16 CSV and XML jobs against row-by-row Python reference implementations."""

import base64
import json
import re
import zlib
from collections import defaultdict
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.support import assert_rows, read_source_rows

# Log level and log type labels, ordered by their 1-based codes, and the install report columns.
LEVELS = "TRACE DEBUG INFO WARN ERROR FATAL".split()
LOG_TYPES = """柜面输入接口 网关输入接口 核心输入接口 输入接口 数据库日志
    输出接口 核心输出接口 网关输出接口 柜面输出接口""".split()
REPORT_HEADER = (
    "Date,Package Name,Current Device Installs,Daily Device Installs,Daily Device Uninstalls,"
    "Daily Device Upgrades,Current User Installs,Total User Installs,Daily User Installs,"
    "Daily User Uninstalls"
).split(",")


def iter_decodable_records(data_dir):
    for row in read_source_rows(data_dir, "packed_topic"):
        try:
            record = json.loads(row["payload"])
            thread_no, log_type, encoded_body = record["message"].split("#;#")
            decompressor = zlib.decompressobj(wbits=31)
            text = decompressor.decompress(
                base64.b64decode(encoded_body, validate=True)
            ).decode()
        except (AttributeError, KeyError, TypeError, ValueError, zlib.error):
            continue
        entries = [
            {field[0]: field[1:] for field in entry.split("#,#") if field}
            for entry in text.split("#;#")
        ]
        entries = [entry for entry in entries if entry]
        is_well_formed = (
            decompressor.eof
            and not decompressor.unused_data
            and log_type in list("123456789")
        )
        has_valid_codes = all(
            set(e) <= set("0123456789") and e.get("0", "2") in list("123456")
            for e in entries
        )
        if is_well_formed and has_valid_codes:
            entries = [
                {**entry, "0": LEVELS[int(entry.get("0", "2")) - 1]}
                for entry in entries
            ]
            yield row, record, thread_no, int(log_type), entries


def packed_log_entries(data_dir):
    return [
        (
            row["msg_offset"],
            entry_no,
            thread_no,
            log_type,
            *map(entry.get, "0123456789"),
        )
        for row, _, thread_no, log_type, entries in iter_decodable_records(data_dir)
        for entry_no, entry in enumerate(entries, start=1)
    ]


def packed_log_decode_stream(data_dir):
    def format_entry(entry):
        fields = {"1": " " * 10, "2": " " * 12, **entry, "0": f"[{entry['0']}]"}
        return " ".join(fields[code] for code in "1204789" if code in fields)

    return [
        (
            row["msg_offset"],
            record.get("host"),
            f"thread_no={thread_no} log_type={LOG_TYPES[log_type - 1]}\n"
            + "\n".join(map(format_entry, entries)),
        )
        for row, record, thread_no, log_type, entries in iter_decodable_records(
            data_dir
        )
    ]


def service_error_rates(data_dir):
    groups = defaultdict(list)
    for row, *_, entries in iter_decodable_records(data_dir):
        for entry in entries:
            groups[row["msg_ts"].date(), entry.get("7")].append(entry)
    rates = []
    for key, entries in groups.items():
        errors = [entry for entry in entries if entry["0"] in ("ERROR", "FATAL")]
        error_sessions = {entry["3"] for entry in errors if "3" in entry}
        rates.append(
            (
                *key,
                len(entries),
                len(errors),
                len(error_sessions),
                len(errors) / len(entries),
            )
        )
    return rates


def get_latest_files(data_dir):
    uploads = sorted(
        read_source_rows(data_dir, "landed_files"), key=lambda row: row["upload_no"]
    )
    return {row["file_path"]: row["content"] for row in uploads}


def parse_csv_reference(text):
    for line in re.findall(r'(?:"[^"]*"|[^"\r\n])+', text):
        fields = re.findall(r'((?:"[^"]*"|[^",])*),', line + ",")
        yield [
            field[1:-1].replace('""', '"') if field.startswith('"') else field
            for field in fields
        ]


def install_report_feed(data_dir):
    rows = []
    for path, content in get_latest_files(data_dir).items():
        match = re.fullmatch(
            r"stats/installs/installs_.+_(\d{4})(\d\d)_overview\.csv", path
        )
        if (
            match
            and "01" <= match[2] <= "12"
            and "201508" <= match[1] + match[2] <= "201610"
        ):
            records = parse_csv_reference(content.decode("utf-16-le").lstrip("\ufeff"))
            header = next(records, [])
            for row_no, record in enumerate(records, start=1):
                fields = dict(zip(header, record))
                values = [fields.get(name) or None for name in REPORT_HEADER]
                rows.append(
                    (
                        path,
                        row_no,
                        date(int(match[1]), int(match[2]), 1),
                        "main",
                        *values,
                    )
                )
    return rows


def schemaless_export_partition(data_dir):
    return [
        (f"p_date={record[0]}", path, row_no, [field or None for field in record])
        for path, content in get_latest_files(data_dir).items()
        if path.endswith(".csv")
        for row_no, record in enumerate(
            parse_csv_reference(content.decode("utf-16-le", "replace").lstrip("\ufeff"))
        )
        if row_no
    ]


def install_monthly_totals(data_dir):
    def parse_count(text):
        return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text or "") else None

    groups = defaultdict(dict)
    for (
        *_,
        day,
        package,
        _,
        _,
        _,
        _,
        current_installs,
        _,
        installs,
        uninstalls,
    ) in sorted(install_report_feed(data_dir), key=lambda row: row[:2]):
        try:
            month = date.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d", day)[0]
            ).replace(day=1)
        except (TypeError, ValueError):
            continue
        if package:
            groups[package, month][day] = (
                parse_count(installs),
                parse_count(uninstalls),
                parse_count(current_installs),
            )
    rows = []
    for key, daily_counts in groups.items():
        installs, uninstalls, current_installs = zip(
            *(daily_counts[day] for day in sorted(daily_counts, reverse=True))
        )
        closing_installs = next(
            (value for value in current_installs if value is not None), None
        )
        rows.append(
            (
                *key,
                len(daily_counts),
                sum(filter(None, installs)),
                sum(filter(None, uninstalls)),
                closing_installs,
            )
        )
    return rows


def xml_field_attributes(data_dir):
    rows = []
    for path, content in get_latest_files(data_dir).items():
        try:
            elements = minidom.parseString(content).getElementsByTagName("fielda")
        except ExpatError:
            continue
        matches = [
            dict(element.attributes.items())
            for element in elements
            if element.parentNode.nodeName == "dataset"
            and element.parentNode.parentNode.nodeName == "analytic"
        ]
        if path.endswith(".xml"):
            rows += [
                (path, match_no, attrs.get("flow"), attrs.get("type"))
                for match_no, attrs in enumerate(matches, 1)
            ]
    return rows


REFERENCE_IMPLEMENTATIONS = {
    func.__name__: func
    for func in (
        packed_log_entries,
        packed_log_decode_stream,
        service_error_rates,
        install_report_feed,
        install_monthly_totals,
        schemaless_export_partition,
        xml_field_attributes,
    )
}


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(results, job, data):
    assert_rows(
        results.table(job, data), REFERENCE_IMPLEMENTATIONS[job](results.folder(data))
    )
