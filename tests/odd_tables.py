"""Generate edge-case rows for the input tables. All data, including the malformed payloads, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SHOP_TIMEZONE, arrow_table, at
from tillstream.schemas import INPUT_TABLES

DAYS = [
    "05-18",
    "05-19",
    "05-20",
    "06-05",
    "06-11",
    "06-12",
    "06-17",
    "06-18",
    "06-18",
    "06-18",
    "06-19",
    "06-20",
]
DEVICES = ["hot", "hot", "hot", "HOT", "hot ", "", None, "000000000000", "7", "设备"]
USERS = ["1", "1", "2", "7", "07", " 7", "", None, "9001", "9002", "424242"]
PAGES = ["home", "good_detail", "good_detail", "cart", "trade", "payment", "Home", None]
TITLES = [
    "岚舟 Pro手机",
    "机手 PRO 舟岚 pro",
    "岚舟 Ｐｒｏ手机",
    "岚舟 ProMax手机壳",
    "𠮷岚舟pro手机🎁<b>$1\\",
    "手表 相机",
    "…",
    "",
    None,
]
FILM_TITLES = [
    "RED-Sea",
    "bored",
    "red red red",
    "Sea红red",
    "untitled draft",
    "Untitled draft",
    "réd",
    "!",
    None,
]
DAY = timedelta(days=1)
TICK = timedelta(milliseconds=1)
LAGS = [
    timedelta(0),
    timedelta(0),
    timedelta(seconds=5),
    DAY,
    DAY + TICK,
    -DAY,
    -DAY - TICK,
    3 * DAY,
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.pick = random.Random(seed).choice

    def moment(self) -> datetime:
        time_of_day = self.pick(["00:00", "00:30", "01:00", "11:00", "12:00"])
        return (
            at(f"2024-{self.pick(DAYS)} {time_of_day}")
            + self.pick([0, 0, 1, -1]) * TICK
        )

    def millis(self, event_time: datetime | None = None) -> int:
        return round((event_time or self.moment()).timestamp() * 1000)

    def written_time(self) -> str | None:
        valid_timestamp = (
            self.moment().astimezone(SHOP_TIMEZONE).strftime("%Y-%m-%d %H:%M:%S")
        )
        return self.pick(
            [valid_timestamp] * 12
            + [
                None,
                "",
                "2024-06-18",
                "2024-06-18 25:00:00",
                "2024-06-31 10:00:00",
                "a/b c",
            ]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + [self.pick(rows) for _ in range(20)] + rows[:1] * 60

    def page_log(self) -> list[dict]:
        rows = []
        for log_id in range(900):
            event_time = self.moment()
            search_term = self.pick(
                ["手机", "机 手 手", "PRO 岚舟 手机 壳", "…", "", "nothing", None]
            )
            item_type, item = self.pick(
                [
                    ("sku_id", self.pick(["1", "2", "3", "x", None])),
                    ("keyword", search_term),
                ]
            )
            rows.append(
                {
                    "log_id": log_id,
                    "mid": self.pick(DEVICES),
                    "user_id": self.pick(USERS),
                    "province_id": self.pick(["1", "01", "", "99", None]),
                    "channel": self.pick(["web", "Web", "", None]),
                    "is_new": self.pick(["1", "0", "true", None]),
                    "version_code": self.pick(["v1", None]),
                    "page_id": self.pick(PAGES),
                    "last_page_id": self.pick([None, "", "home"]),
                    "page_item": item,
                    "page_item_type": item_type,
                    "during_time": self.pick([0, -5, 10, 10**12]),
                    "ts": self.pick(
                        [self.millis(event_time)] * 20 + [0, -1, 4 * 10**12]
                    ),
                    "arrived_at": event_time + self.pick(LAGS),
                }
            )
        return self.with_copies(rows)

    def orders(self) -> tuple[list[dict], list[dict]]:
        amounts = [None, 0.0, 0.07, 19.99, -5.0, 1234567.89]
        headers = [
            {
                "id": order_id,
                "user_id": self.pick(
                    [1, 1, 7, 0, 9001, 9002, 9003, 9004, 9005, 424242, None]
                ),
                "province_id": self.pick([1, 2, 99, None]),
                "total_amount": self.pick(amounts),
                "feight_fee": self.pick(amounts),
                "create_time": self.written_time(),
                "arrived_at": self.moment(),
            }
            for order_id in range(150)
        ]
        lines = []
        for line_id in range(450):
            header = self.pick([headers[0], self.pick(headers), self.pick(headers)])
            lines.append(
                {
                    "id": line_id,
                    "order_id": self.pick([header["id"]] * 15 + [None, 999]),
                    "sku_id": self.pick([1, None, *[self.pick(range(200))] * 6]),
                    "order_price": self.pick(amounts),
                    "sku_name": self.pick(TITLES),
                    "split_total_amount": self.pick(amounts),
                    "arrived_at": header["arrived_at"] + self.pick(LAGS),
                }
            )
        return self.with_copies(headers), self.with_copies(lines)

    def user_info(self) -> list[dict]:
        birthdays = [
            "2004-06-19",
            "2004-06-20",
            "1994-06-19",
            "1994-06-20",
            "2024-6-1",
            "2025-06-18",
        ]
        genders = ["F", "女", "", "m", None, "M"]
        ids = [9001, 9002, 9003, 9004, 9005, 0]
        return [
            {
                "id": user_id,
                "gender": gender,
                "birthday": birthday,
                "create_time": self.written_time(),
            }
            for user_id, gender, birthday in zip(ids, genders, birthdays)
        ]

    def topic(self, payloads: list[dict]) -> list[dict]:
        json_options = [{}, {"ensure_ascii": False}, {"indent": 1}]
        serialized = [
            json.dumps(payload, **self.pick(json_options)) for payload in payloads
        ]
        serialized += serialized[:30] + [
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            f"[{serialized[0]}]",
            serialized[1][:-1],
        ]
        serialized += [
            serialized[2] + " x",
            serialized[3] + serialized[4],
            f"{serialized[5]},{serialized[6]}",
        ]
        return [
            {
                "partition_id": self.pick([8, 9]),
                "msg_offset": 3 * index,
                "arrived_at": self.moment(),
                "payload": text,
            }
            for index, text in enumerate(serialized)
        ]

    def section(self, value):
        return self.pick(
            [value] * 12 + [None, {}, [], "text", "", 5, [value], json.dumps(value)]
        )

    def log_record(self) -> dict:
        def sample_item() -> dict:
            return {
                "item": self.pick([1, "1", "2", "02", None]),
                "item_type": self.pick(["sku_id"] * 4 + ["keyword"]),
            }

        def sample_numeric_field():
            return self.pick([12, "12", "-3", "n/a", 1.5, True, None, "", " 4", 10**20])

        page = {
            "page_id": self.pick(PAGES),
            "last_page_id": self.pick([None, ""]),
            "during_time": sample_numeric_field(),
        }
        displays = [
            self.section({"display_type": "query", "order": order, **sample_item()})
            for order in (1, "1", 2)
        ]
        actions = [
            self.section(
                {
                    "action_id": self.pick(["cart_add", "favor_add"]),
                    "ts": sample_numeric_field(),
                    **sample_item(),
                }
            )
        ]
        fields = {
            "common": self.section(
                {
                    "mid": self.pick([*DEVICES, 7]),
                    "uid": self.pick(USERS),
                    "ar": 1,
                    "vc": "v1",
                }
            ),
            "page": self.section(page | sample_item()),
            "displays": self.section(displays),
            "actions": self.section(actions),
            "start": self.section(
                {
                    "entry": "icon",
                    "loading_time": sample_numeric_field(),
                    "open_ad_skip_ms": sample_numeric_field(),
                }
            ),
            "err": self.pick([None] * 10 + [{}, {"error_code": 1}, "text"]),
            "ts": self.pick(
                [self.millis()] * 8 + [str(self.millis()), sample_numeric_field()]
            ),
        }
        return {
            name: value
            for name, value in fields.items()
            if self.pick([True] * 9 + [False])
        }

    def change_record(self) -> dict:
        table = self.pick(
            ["order_info", "order_detail", "user_info"] * 3
            + ["base_province", "Order_Info"]
        )
        row_id = self.pick(range(40) if table.startswith("order") else [1, 1, 2, 7])
        data = {
            "id": self.pick([row_id] * 8 + [str(row_id), f"0{row_id}", None, "x"]),
            "order_id": self.pick([self.pick(range(40)), "3", None]),
            "user_id": self.pick([1, "2", 7, None, "seven"]),
            "province_id": self.pick([1, 2, None]),
            "order_status": self.pick(["created", "paid", 1002, None]),
            "total_amount": self.pick([1.5, "2.50", "free", None, 3]),
            "split_total_amount": self.pick([1.5, "2.50", "NaN", None]),
            "create_time": self.written_time(),
            "gender": self.pick(["F", "M", None]),
            "birthday": self.pick(["2000-02-29", None]),
            "name": self.pick(["东🎁", 'say "1.50"', None]),
        }
        change_type = self.pick(
            ["insert"] * 4
            + ["update"] * 2
            + ["delete", "bootstrap-insert", "INSERT", None]
        )
        return {"table": table, "type": change_type, "data": self.section(data)}

    def saved_offsets(self) -> list[dict]:
        return [
            {
                "group_id": self.pick(["log_split", "Log_split"]),
                "topic": self.pick(["app_log", "db_changes", "other"]),
                "partition_id": self.pick([8, 77]),
                "next_offset": self.pick([0, 100, 300, 301]),
                "saved_at": at(self.pick(["2024-06-01", "2024-06-02"])),
            }
            for _ in range(60)
        ]

    def film(self, film_id: str | None) -> dict:
        actors = [
            self.pick(
                [{"name": "Ada"}, {"name": "ada"}, {"name": ""}, {"name": None}, None]
            )
            for _ in range(3)
        ]
        return {
            "id": film_id,
            "name": self.pick(FILM_TITLES),
            "score": self.pick([None, 4.9, 5.0, 10.0]),
            "actor_list": self.pick([actors, actors, [], None]),
        }

    def film_requests(self) -> list[dict]:
        return [
            {
                "seq": 100 * index + 1,
                "op": self.pick(
                    ["put", "update", "update", "delete", "get", "post", "PUT"]
                ),
                "set_fields": self.pick(
                    [
                        None,
                        [],
                        ["name"],
                        ["score", None],
                        ["actor_list", "name"],
                        ["Name", "id"],
                    ]
                ),
                **self.film(
                    self.pick(["odd0", "", None, *[f"odd{self.pick(range(60))}"] * 3])
                ),
            }
            for index in range(300)
        ]

    def tables(self) -> dict[str, list[dict]]:
        headers, lines = self.orders()
        return {
            "page_log": self.page_log(),
            "order_info": headers,
            "order_detail": lines,
            "user_info": self.user_info(),
            "app_log": self.topic([self.log_record() for _ in range(500)]),
            "db_changes": self.topic([self.change_record() for _ in range(600)]),
            "saved_offsets": self.saved_offsets(),
            "films": [self.film(f"odd{index}") for index in range(40)],
            "film_requests": self.film_requests(),
        }


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 1) -> None:
    """Copy the input tables from ``source_dir`` to ``output_dir``, appending edge-case rows."""
    edge_case_rows = EdgeCaseGenerator(seed).tables()
    for name, schema in INPUT_TABLES.items():
        edge_case_table = arrow_table(schema, edge_case_rows.get(name, []))
        combined_table = pa.concat_tables(
            [
                pq.read_table(f"{source_dir}/{name}.parquet").cast(
                    edge_case_table.schema
                ),
                edge_case_table,
            ]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
