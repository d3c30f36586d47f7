"""Small synthetic source tables with a high rate of edge cases.

The malformed JSON, XML, gzip and CSV data is intentional. Keys have low cardinality, so duplicates,
updates and ties are common, and every table is skewed so that one key has about a third of the rows.
"""

from __future__ import annotations

import base64
import gzip
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_source
from weirhouse.sources.tables import SCHEMAS

MISSING_VALUES = [None, "", "NULL", "null"]
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        '\\"',
        " padded ",
        " ",
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
    ),
    *(
        "sep\u0001arated",
        "bell\u0007",
        "#hash",
        "Null",
        "nil",
        "ｚ wide",
        "😀 emoji",
        "é",
        "x" * 40_000,
    ),
]
BAD_DATES = [
    *(
        "2016-02-30",
        "2016-3-5",
        "2016/03/05",
        " 2016-03-05",
        "2016-03-05\n",
        "2016-03-05 10:00:00",
    ),
    *("1899-12-31", "2100-01-01", "２０１６-03-05", "a=b%20", "9" * 300),
]
BAD_NUMBERS = [
    "1.",
    "+1",
    " 2",
    "2 ",
    "1e3",
    "1,204",
    "1234567890",
    "1.23456",
    "３",
    "7\n",
    "--1",
]
# The second timestamp falls in a DST gap in some time zones, and in the same second as the third.
LOAD_TIMESTAMPS = [
    datetime(2015, 7, 1, 2, 10),
    datetime(2016, 3, 13, 2, 30, 5, 100_000),
    datetime(2016, 3, 13, 2, 30, 5, 999_999),
    datetime(2016, 7, 1, 23, 59, 59),
]
BARCODES = [*map(str, range(8, 22)), "8 ", "ｚ", "😀", 'q"\\', "a/b"]
SHOW_IDS = ["1", "10", "9", "09", "1 "]
EVENT_IDS = ["5001", "5002", "5003", "5004 "]
CATEGORIES = ["food", "Food", "food ", "toys", "ｚ", "😀", "a,b"]


class RowGenerator(Random):
    """Seeded generator of synthetic source rows."""

    def mostly(self, default, edge_cases: list, rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def skewed(self, keys: list):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def positions(self, count: int) -> list[int]:
        return sorted(self.sample(range(1, 10**13), count))

    def with_copies(self, rows: Iterator[dict]) -> list[dict]:
        rows = list(rows)
        return rows + self.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 3)

    def day(self, days: list[date]) -> str | None:
        return self.mostly(str(self.skewed(days)), MISSING_VALUES + BAD_DATES, 0.08)

    def number(self, valid_values: list[str]) -> str | None:
        return self.mostly(
            self.mostly(self.choice(valid_values), MISSING_VALUES), BAD_NUMBERS, 0.02
        )

    def damaged(self, value: object) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        bad_payloads = [
            None,
            "",
            text[:-1],
            text + "x",
            text + "]",
            text + ",1",
            f"[{text}]",
            "7",
            "null",
        ]
        return self.mostly(
            self.mostly(text, [f" {text}\n"]),
            [*bad_payloads, text.replace('"', "'")],
            0.06,
        )

    def some_of(self, fields: dict) -> dict:
        return {
            name: self.mostly(value, [None], 0.04)
            for name, value in fields.items()
            if self.random() > 0.04
        }

    def stg_order(self) -> Iterator[dict]:
        boundary_dates = [
            "2016-03-29",
            "2016-03-26",
            "2016-03-25",
            "2015-11-04",
            "2015-11-03",
            "2016-06-30",
        ]
        boundary_dates += [
            "2016-07-01",
            "2016-08-01",
            "2016-10-01",
            "2016-10-02",
            "2015-12-31",
            "1900-01-01",
        ]
        days = [
            *map(date.fromisoformat, boundary_dates),
            *(date(2016, 1, 4) + timedelta(9 * n) for n in range(18)),
        ]
        amounts = [
            "0",
            "0.00",
            "-0",
            "1.5",
            "19.99",
            "-3.0001",
            "007",
            "250.0099",
            "999999999.9999",
        ]
        for line_seq in self.positions(900):
            yield {
                "line_seq": line_seq,
                "load_dt": date(2016, 6, 28) + timedelta(self.randrange(5)),
                "pay_dt": self.day(days),
                "user_id": self.mostly(
                    self.skewed([f"u{n}" for n in range(30)] + ["u1 ", "😀"]),
                    MISSING_VALUES,
                    0.03,
                ),
                "order_id": self.mostly(
                    self.skewed(["o1", "o2", "o3", "o,4"]), MISSING_VALUES, 0.03
                ),
                "barcode": self.mostly(
                    self.skewed(BARCODES), [*MISSING_VALUES, "unknown"], 0.05
                ),
                "quantity": self.number(
                    ["1", "2", "3", "0", "-1", "-7", "7", "20", "21", "999999999"]
                ),
                "warehouse_id": self.mostly(self.choice("12"), MISSING_VALUES),
                **{
                    f"{role}_id": self.choice([*SHOW_IDS, "unknown", *MISSING_VALUES])
                    for role in ("show", "preview_show", "replay_show")
                },
                "coupon_id": self.mostly(
                    self.choice(MISSING_VALUES), EDGE_CASE_TEXTS, 0.3
                ),
                "event_id": self.choice([*EVENT_IDS, "unknown", *MISSING_VALUES]),
                "price": self.number(amounts),
                **{
                    f"{amount_type}_amount": self.number(amounts)
                    for amount_type in (
                        "copon_discount",
                        "system_discount",
                        "tax",
                        "logistics",
                    )
                },
            }

    def stg_product(self) -> Iterator[dict]:
        for line_seq in self.positions(70):
            load_index = self.randrange(len(LOAD_TIMESTAMPS))
            yield {
                "line_seq": line_seq,
                "load_ts": LOAD_TIMESTAMPS[load_index],
                "barcode": self.mostly(self.skewed(BARCODES), MISSING_VALUES),
                "product_name": self.choice(EDGE_CASE_TEXTS + MISSING_VALUES),
                "category_1": self.mostly(
                    self.choice([*CATEGORIES, f"only {9 - load_index}"]),
                    MISSING_VALUES,
                    0.25,
                ),
                "category_2": self.mostly(
                    self.choice([*CATEGORIES, f"line {line_seq}"]), MISSING_VALUES, 0.25
                ),
            }

    def stg_show(self) -> Iterator[dict]:
        timestamps = [
            "2016-03-18T16:15:00+0800",
            "2016-02-30T00:00:00+0800",
            "2015-01-01",
            "soon",
            *MISSING_VALUES,
        ]
        for line_seq in self.positions(40):
            yield {
                "line_seq": line_seq,
                "load_ts": self.choice(LOAD_TIMESTAMPS),
                "show_id": self.mostly(
                    self.skewed(SHOW_IDS + BARCODES[:8]), MISSING_VALUES
                ),
                "show_name": self.choice(EDGE_CASE_TEXTS + MISSING_VALUES),
                "begin_ts": self.choice(timestamps),
                "end_ts": self.choice(timestamps),
            }

    def stg_event(self) -> Iterator[dict]:
        for line_seq, name in zip(
            self.positions(46), (EDGE_CASE_TEXTS + MISSING_VALUES) * 2
        ):
            yield {
                "line_seq": line_seq,
                "event_id": self.mostly(
                    self.skewed([*EVENT_IDS, "unsold"]), MISSING_VALUES
                ),
                "type_name": self.mostly(
                    self.choice(["专题", "活动"]),
                    ["专题 ", "活動", *MISSING_VALUES],
                    0.2,
                ),
                "event_name": name,
                "create_dt": self.day([date(2015, 7, 1), date(2099, 12, 31)]),
            }

    def stg_inventory(self) -> Iterator[dict]:
        days = [
            date(2016, 3, 29) + timedelta(n) for n in (0, -7, -3, 2, 3, 4, 6, 7, 93)
        ]
        for line_seq in self.positions(400):
            warehouse_id = self.mostly(self.choice("12"), ["a/b: c", *MISSING_VALUES])
            yield {
                "line_seq": line_seq,
                "snapshot_dt": self.day(days if warehouse_id == "1" else days[:-2]),
                "warehouse_id": warehouse_id,
                "barcode": self.mostly(
                    self.skewed(BARCODES), [*MISSING_VALUES, "unknown"], 0.05
                ),
                "stock": self.number(
                    ["0", "0", "-5", "50", "100", "-100", "250", "999999999", "-99999"]
                ),
            }

    def stg_dau(self) -> list[dict]:
        days = [date(2016, 3, 22) + timedelta(n) for n in range(9)]
        rows = (
            {
                "rn": self.mostly(str(n), MISSING_VALUES),
                "dt": self.day(days),
                "dau": self.number(["0", "-4", "80"]),
            }
            for n in range(30)
        )
        return [*self.with_copies(rows), {}, {"rn": "rn", "dt": "dt", "dau": "dau"}]

    def read_log(self) -> list[dict]:
        hours = [
            "2016060100",
            "2016053123",
            "2016060423",
            "2016060500",
            "2016060124",
            "2016063100",
            "2017031202",
        ]
        file_names = [f"readtime_{hour}.log" for hour in hours]
        file_names += [
            "readtime_2016060100.log.tmp",
            "readtime_2016060100xlog",
            "readtime_201606010.log",
        ]
        edge_case_times = ["", "0", "-5", "9" * 13, "9" * 25]

        def generate_line() -> str:
            midnight_ms = 1_464_796_800_000 + 86_400_000 * self.choice([0, 1, 6, 7, 9])
            params = [
                f"readingTime={self.mostly(midnight_ms - self.randrange(2), edge_case_times)}",
                f"userId={self.skewed(['7', '8', '8 ', 'a=b', 'é', '%41', *map(str, range(20)), ''])}",
                f"logTime={self.mostly(self.choice(['5', '-3', '999999999']), BAD_NUMBERS[:-2])}",
                *self.sample(
                    [
                        "",
                        "bare",
                        "=",
                        "=x",
                        "userId=9",
                        "userid=1",
                        "xuserId=2",
                        "userId",
                        "a=1",
                    ],
                    2,
                ),
            ]
            self.shuffle(params)
            line = "clock|reader|" + "&".join(params) + self.mostly("", ["|logTime=1"])
            return self.mostly(line, ["", "a|b", "||", " "], 0.05)

        return self.with_copies(
            {
                "host": self.skewed(["a", "b", "c"]),
                "file_name": self.skewed(file_names),
                "byte_offset": offset,
                "line": generate_line(),
            }
            for offset in self.positions(300)
        )

    def apm_topic(self) -> Iterator[dict]:
        for n, offset in enumerate(self.positions(400)):
            calls = [
                self.some_of(
                    {
                        "interfaceID": self.skewed(["3001", "3002", "3003", "", "a"]),
                        "state": self.choice(["ok", "error", "timeout", "Timeout"]),
                        "timeDuration": self.choice(
                            [self.randrange(5000) / 10, 7, 1e-3]
                        ),
                    }
                )
                for _ in range(self.randrange(5))
            ]
            basic_info = {
                "appID": self.skewed(["a", "b", "A", "", "😀"]),
                "appVersion": "1",
                "Model": "m",
                "mobileOS": "o",
            }
            report = self.some_of(
                {"basicInfo": self.some_of(basic_info), "interfaceInfos": calls}
            )
            log_entry = {
                "logger_name": self.mostly("APMInfoDev", ["apminfodev"], 0.05),
                "message": self.damaged(report),
            }
            delay = self.mostly(
                timedelta(0),
                [timedelta(microseconds=1), timedelta(hours=3), timedelta(hours=30)],
                0.3,
            )
            yield {
                "msg_offset": offset,
                "partition_no": self.mostly(
                    self.skewed([0, 1, 2, 3][: 4 if n < 350 else 3]), [-1, 4], 0.03
                ),
                "msg_ts": datetime(2018, 3, 9) + timedelta(minutes=20 * n) - delay,
                "payload": self.damaged(
                    {"message": self.damaged(self.some_of(log_entry))}
                ),
            }

    def packed_topic(self) -> Iterator[dict]:
        fields = [
            "01",
            "03",
            "05",
            "06",
            "12018-07-10",
            "1",
            "210:00:00.000",
            "3s1",
            "3s2",
            "4>>",
            "5t",
            "6l",
        ]
        fields += ["7pay", "7Pay", "8proc", "9two\nlines", "9 100%s ", "9好", ""]
        bad_fields = ["07", "0", "012", "x", "９"]
        for offset in self.positions(200):
            entries = [
                "#,#".join(
                    self.mostly(self.choice(fields), bad_fields, 0.01)
                    for _ in range(self.randrange(8))
                )
                for _ in range(self.randrange(5))
            ]
            raw_bytes = "#;#".join(entries).encode()
            compressed = gzip.compress(raw_bytes, mtime=0)
            compressed = self.mostly(
                compressed,
                [
                    compressed[:-3],
                    compressed + b"x",
                    raw_bytes,
                    b"",
                    gzip.compress(b"9\xff", mtime=0),
                ],
            )
            encoded = base64.b64encode(compressed).decode()
            parts = [
                self.choice(["1", "", "x"]),
                self.mostly(self.choice("123456789"), ["0", "10", "", "1\n"]),
                self.mostly(encoded, ["?" + encoded, encoded[1:], "é"], 0.05),
            ]
            message = "#;#".join(self.mostly(parts, [parts[:2], [*parts, ""]], 0.05))
            yield {
                "msg_offset": offset,
                "msg_ts": datetime(2018, 7, 10) + timedelta(hours=self.randrange(48)),
                "payload": self.damaged(
                    self.some_of(
                        {"host": "core-1", "message": message, "zone": {"n": 1}}
                    )
                ),
            }

    def binlog_events(self) -> list[dict]:
        def generate_row() -> dict:
            return {
                "openid": self.skewed(["a", "b", "c", "d", "e", "f", "nil", "", None]),
                "state": self.mostly(1, [None, -2]),
                "nickname": self.mostly("n", ["", None, "nil", " ", "a\nb"]),
                "subscribe_time": self.mostly(
                    LOAD_TIMESTAMPS[1],
                    [LOAD_TIMESTAMPS[2], datetime(1969, 12, 31, 23, 59, 59, 5), None],
                ),
                "coupon_date": self.mostly(None, [date(2016, 5, 2)]),
                "active_bits": self.mostly(9, [0, None, -1, -(2**63), 2**40], 0.2),
            }

        def generate_event(log_pos: int) -> dict:
            event_type = self.choice(
                [
                    "TABLE_MAP",
                    "WRITE_ROWS",
                    "WRITE_ROWS",
                    "UPDATE_ROWS",
                    "DELETE_ROWS",
                    "XID",
                ]
            )
            row_images = [
                self.mostly(
                    self.some_of(
                        {"old_row": generate_row(), "new_row": generate_row()}
                    ),
                    [None],
                )
                for _ in range(self.randrange(4))
            ]
            return {
                "log_pos": log_pos,
                "event_ts": LOAD_TIMESTAMPS[0],
                "event_type": event_type,
                "table_id": self.skewed([70, 71, 72, None]),
                "db_name": self.choice(["members", "archive", None]),
                "table_name": self.mostly(
                    "WxAccountTable", ["wxaccounttable", None], 0.3
                ),
                "images": self.mostly(row_images, [None]),
            }

        return self.with_copies(map(generate_event, self.positions(400)))

    def install_report(self, package: str) -> bytes:
        columns = [
            "Date",
            "Package Name",
            "Current User Installs",
            "Daily User Installs",
            "Daily User Uninstalls",
        ]
        header = self.sample(
            [*columns, "Remark", "date", "Total User Installs"], self.choice([7, 8, 8])
        )
        values_by_column = {
            "Date": ["2015-08-01", "2015-08-02", "2015-09-30", "2015-02-30", ""],
            "Package Name": [package, f'"{package}"', "z", ""],
        }
        metric_values = [
            "1",
            "20",
            "-3",
            "",
            '""',
            '"1,204"',
            '"a ""b"""',
            '"two\nlines"',
            " 4",
            "NULL",
        ]
        lines = [",".join(header)]
        for _ in range(self.randrange(8)):
            record = [
                self.choice(values_by_column.get(column, metric_values))
                for column in header
            ]
            lines.append(
                ",".join(self.mostly(record, [record[:3], [*record, "extra"], []], 0.3))
            )
        newline = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff"])
            + newline.join(lines)
            + self.choice(["", newline])
        ).encode("utf-16-le")

    def description(self) -> bytes:
        fields = [
            '<fielda flow="in&amp;out" type="文本"/>',
            '<fielda flow=""/>',
            '<fielda type="&#65;"/>',
            "<fielda/>",
        ]
        fields += [
            '<!-- <fielda flow="no"/> -->',
            '<group><fielda flow="no"/></group>',
            '<Fielda flow="no"/>',
        ]
        fields += [
            '<fielda flow="outer"><analytic><dataset><fielda flow="inner"/></dataset></analytic></fielda>'
        ]
        dataset = (
            f"<dataset>{''.join(self.choices(fields, k=self.randrange(6)))}</dataset>"
        )
        text = self.choice(
            [
                f"<analytic>{dataset}</analytic>",
                f"<s>{dataset}<t><analytic>{dataset * 2}</analytic></t></s>",
            ]
        )
        return self.mostly(
            text.encode(),
            [b"", text[:-2].encode(), b"<a>\xff</a>", (text * 2).encode()],
            0.3,
        )

    def landed_files(self) -> Iterator[dict]:
        for upload_no in self.positions(120):
            package = self.skewed(["app", "app_201501", "other.app"])
            month = self.choice(
                [
                    "201507",
                    "201508",
                    "201509",
                    "201602",
                    "201610",
                    "201611",
                    "201613",
                    "201600",
                ]
            )
            report_path = f"stats/installs/installs_{package}_{month}_overview.csv"
            similar_paths = [
                report_path + ".bak",
                "x/" + report_path,
                "stats/installs/installs_old_201401_overview.csv",
            ]
            if self.random() < 0.3:
                path = f"schemas/{self.randrange(25)}" + self.mostly(".xml", [".XML"])
                content = self.description()
            else:
                path = self.mostly(report_path, similar_paths, 0.2)
                content = self.mostly(self.install_report(package), [b""], 0.05)
            yield {
                "upload_no": upload_no,
                "file_path": path,
                "updated_ts": self.choice(LOAD_TIMESTAMPS),
                "content": content,
            }

    def shop_responses(self) -> Iterator[dict]:
        def generate_nested_field(factory) -> object:
            items = [
                self.mostly(factory(), [None, 3, "text", [factory()]], 0.2)
                for _ in range(self.randrange(4))
            ]
            return self.mostly(items, [factory(), factory(), None, "text", 0], 0.4)

        def generate_dish() -> dict:
            return self.some_of(
                {
                    "name": self.choice(EDGE_CASE_TEXTS[:-1]),
                    "price": self.choice([12, 0.1, 1e-7]),
                }
            )

        def generate_menu() -> dict:
            return self.some_of(
                {
                    "title": self.choice(["lunch", ""]),
                    "dishes": generate_nested_field(generate_dish),
                }
            )

        for shop_id in range(80):
            statuses = self.choices(
                [200, 200, 404, 500, 502, 502, 503], k=self.randint(1, 4)
            )
            statuses = [502] * 90 + [200, 404] if shop_id == 7 else statuses
            for attempt, status in zip(
                sorted(self.sample(range(-5, 500), len(statuses))), statuses
            ):
                yield {
                    "shop_id": shop_id,
                    "attempt": attempt,
                    "status": status,
                    "body": self.damaged(
                        {"menus": generate_nested_field(generate_menu)}
                    ),
                }

    def events(self) -> list[dict]:
        return self.with_copies(
            {
                "event_id": self.randrange(100),
                "ts": self.mostly(
                    LOAD_TIMESTAMPS[1] + timedelta(microseconds=self.randrange(60)),
                    [None],
                ),
                "user_id": self.skewed([None, 1, 2, 3]),
                "event_type": self.choice(["view", "view", "view", "View", None]),
                "value": self.mostly(self.randrange(-8, 80) / 4, [None]),
            }
            for _ in range(300)
        )

    def text(self) -> str | None:
        vocabulary = [
            "the",
            "The",
            "the,",
            "",
            "a\tb",
            "a\nb",
            "é",
            "e\u0301",
            "\u00a0",
            f"w{self.randrange(99)}",
        ]
        return self.mostly(
            " ".join(self.skewed(vocabulary) for _ in range(self.randrange(40))),
            [None, "", "  "],
        )

    def documents(self) -> list[dict]:
        return [
            {"doc_id": doc_id, "text": self.text()} for doc_id in self.positions(60)
        ]

    def conversations(self) -> list[dict]:
        return self.with_copies(
            {"conv_id": n // 3, "turn": n % 3, "text": self.text()} for n in range(20)
        )

    def benchmark(self) -> list[dict]:
        return [{"item_id": n, "text": self.text()} for n in range(10)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate and write every source table, with rows in random order."""
    for table in SCHEMAS:
        generator = RowGenerator(f"{table} {seed}")
        rows = list(getattr(generator, table)())
        generator.shuffle(rows)
        write_source(data_dir, table, rows)
