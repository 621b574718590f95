"""Small input tables that cover edge cases and malformed data.

All data here, including the corrupt files and error pages, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crosscurrent.schema import SCHEMAS

METRICS = ["cheque_volume", "cheque_value", "mobile_volume", "mobile_value"]
EDGE_CASE_PERIODS = [
    *(
        None,
        "",
        "2020",
        "2020-1",
        "2020-13",
        "2020-00",
        "2020-02-30",
        "2020-Q1",
        "2020/01/15",
        "2020-01-15 junk",
    ),
    *(
        "0000-01",
        "0001-01",
        "1582-10-10",
        "9999-12-31",
        "๒๐๒๐-๐๑",
        " 2020-02-29\n",
        "2020-01​",
        "+2020-01",
    ),
]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "-",
        ".",
        "n.a.",
        "NaN",
        "inf",
        "(5)",
        "1d",
        "1_000",
        "๑๒",
        "1 000",
        "1e",
        "e5",
        "1e30",
        "--1",
    ),
    *(
        "0",
        "-0",
        "-5",
        "+5",
        "5.",
        ".5",
        "1,2,3",
        "1e3",
        "15E-1",
        "\t7\n",
        "8 ",
        "　9\u0085",
        "1,200.50",
    ),
    *(
        "0.0000005",
        "-0.0000005",
        "0.00000049",
        "1" + "0" * 22,
        "9" * 22,
        "0" * 50 + "1",
    ),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,6)": pa.decimal128(28, 6),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, rows), path)


def write_folder(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    rows_by_table = {
        "entities": make_entities(rng),
        "metric_units": metric_units(),
        "catalog_responses": catalog_responses(random.Random(seed)),
        "payments": make_payments(rng),
        "observations_long": observations_long(rng),
        "raw_records": raw_records(rng),
        **archive(rng),
        **make_request_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def month(number: int, day: int = 1) -> date:
    return date(2014 + number // 12, number % 12 + 1, day)


def figure(number: float | None) -> Decimal | None:
    return None if number is None else Decimal(f"{number:.6f}")


def make_entities(rng):
    chain = {entity: entity - 1 for entity in range(2, 20)}
    cycles = {20: 20, 21: 20, 22: 23, 23: 24, 24: 22, 25: 24, 26: 25}
    parents = {1: None, **chain, **cycles, 27: 999, -7: 3, 2**62: 1}
    parents |= {entity: rng.randrange(1, entity) for entity in range(30, 44)}
    kinds = [None, "bank", "bank", "Bank", ""]
    provinces = [None, "North", "North", "ใต้", "North "]
    return [
        (entity, None, rng.choice(kinds), rng.choice(provinces), parent)
        for entity, parent in parents.items()
    ]


def metric_units():
    return [
        ("cheque_volume", "cheque", "volume", "thousand transactions", 1000),
        ("cheque_value", "cheque", "value", " Billion Baht", 10**9),
        ("mobile_volume", "mobile", "volume", "thousand transactions", 1000),
        ("mobile_value", "mobile", "value", "billion baht", 10**9),
        ("mobile_value_qr", "mobile", "value", "million baht", 10**6),
        ("card_value", "debit.card", "value", "million baht", 10**6),
        ("card_holders", "debit.card", "stock", "people", 1),
    ]


def make_payments(rng):
    def generate_logistic_series(number):
        midpoint = rng.uniform(50, 190)
        growth_rate = rng.uniform(0.02, 0.1)
        for t in range(rng.choice([0, 0, 30, 57]), rng.choice([149, 149, 140, 100])):
            for day in rng.choices([[1], [], [15], [1, 15]], [200, number % 3, 1, 1])[
                0
            ]:
                share = 1 / (1 + math.exp(growth_rate * (midpoint - t)))
                levels = [90 * 0.99**t, 50 * (1 - share), 4000 * share, 50 * share]
                noisy = [level * rng.gauss(1, 0.02) for level in levels]
                yield month(t, day), [
                    rng.choices([x, None, 0, -x, 10 * x], [400, 2, 1, 1, 1])[0]
                    for x in noisy
                ]

    def make_discrete_series():
        values = [None, -1, 0, 0.1, 0.3, 8]
        weights = [1, 9, 9, 20, 20, 5]
        return [(month(t), rng.choices(values, weights, k=4)) for t in range(48, 144)]

    def make_series(values_fn, months=range(60, 144)):
        return [(month(t), values_fn(t)) for t in months]

    series = {
        entity: list(generate_logistic_series(entity))
        for entity in [*range(1, 28, 2), 20, 22, 29, -7, 2**62]
    }
    series |= {entity: make_discrete_series() for entity in (30, 31, 32)}
    series |= {entity: make_series(lambda t: [5, 3, 7, 3]) for entity in (33, 34, 35)}
    series[36] = make_series(
        lambda t: [
            0.1 * 3 ** (t // 12 - 5),
            0.3 * 3 ** (t // 12 - 5),
            0.7 * (t // 12),
            0.1 * (t // 12),
        ]
    )
    series[37] = make_series(lambda t: [300 if t < 100 else 100, 9, 2 ** (t // 12), 1])
    series[38] = make_series(lambda t: [0.3 * 0.9 ** (t // 12 - 5), None, None, 2])
    series[39] = make_series(lambda t: [7 * 0.9 ** (t // 12 - 5), 0, 0, None])
    series[40] = make_series(lambda t: [None] * 4, range(12))
    series[41] = [
        (month(-200), [200, 0.0001, 0, 1]),
        (month(12), [202.01, -0.000101, 5, 1]),
        (month(36), [2, 0.000001, -2, 0.000001]),
        (month(48), [2.0001, 1, -1.9999, 1]),
        (month(60), [200.1, 3, None, 4]),
    ]
    return [
        (entity, period, *map(figure, values))
        for entity, rows in series.items()
        for period, values in rows
    ]


def observations_long(rng):
    rows = [
        (1, date(1990, 3, 31), "cheque_value", figure(1)),
        (9, date(1995, 1, 1), "wire_volume", figure(0)),
    ]
    for entity in (1, 2, -7):
        for metric in [
            *METRICS,
            "mobile_value_qr",
            "card_value",
            "card_holders",
            "Cheque_Value",
        ]:
            level = rng.choice([1, 1000])
            is_discrete = rng.random() < 0.3
            for t in range(rng.choice([40, 48, 70]), rng.choice([100, 131])):
                for day in rng.choices([[1], [], [15], [1, 15]], [150, 1, 1, 1])[0]:
                    seasonal_value = (
                        level
                        * (1 + 0.2 * math.sin(t * math.pi / 6))
                        * rng.gauss(1, 0.02)
                    )
                    seasonal_value *= rng.choices(
                        [1, 10, 0.1, 0, -1], [100, 1, 1, 1, 1]
                    )[0]
                    value = (
                        rng.choice([-1, 0, 0.2, 1, 1, 5])
                        if is_discrete
                        else seasonal_value
                    )
                    rows.append((entity, month(t, day), metric, figure(value)))
    for metric, value in (
        ("cheque_volume", 0.1),
        ("mobile_volume", -0.1),
        ("cheque_value", 0),
    ):
        rows += [(5, month(t), metric, figure(value)) for t in range(60, 100)]
    return rows


def raw_records(rng):
    # The last two names sort one way by code point and the other way in UTF-16.
    sources = [
        "a.json",
        "B.json",
        "a_p10.json",
        "a_p2.json",
        "",
        "ก.json",
        "～.json",
        "\U0001f600.json",
    ]
    days = [
        date(2025, 1, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 4, 2),
        date(2026, 1, 15),
    ]
    periods = [
        f"{year}-{mm:02}{day}"
        for year in (2019, 2020, 2026)
        for mm in (1, 6)
        for day in ("", "", "-01", "-15")
    ]
    rows = [
        (
            8,
            "cheque_value",
            "bad.json",
            date(2025, 8, 1),
            0,
            None,
            "-",
            datetime(2025, 8, 1, 23, 59, 59),
        )
    ]
    for entity in (1, 2, 4, 40, -7):
        for metric in [*METRICS, "Cheque_Value"]:
            for source in sources:
                day = rng.choice(days)
                for pos in rng.sample([*range(12), 63, 64, 127, 2**31 - 1], 12):
                    period = rng.choice(
                        EDGE_CASE_PERIODS if rng.random() < 0.15 else periods
                    )
                    value = rng.choice(
                        EDGE_CASE_VALUES
                        if rng.random() < 0.3
                        else ["1", "1.0", "2", "1,200.5"]
                    )
                    loaded_at = datetime(day.year, day.month, day.day) + timedelta(
                        hours=rng.choice([0, 23, 24, 9000])
                    )
                    rows += [
                        (entity, metric, source, day, pos, period, value, loaded_at)
                    ] * rng.choice([1, 1, 1, 3])
    return rows


def make_observations(
    months,
    value_fn=lambda t: f"{1000 + t:,}",
    period_key="period_start",
    value_key="value",
):
    return [{period_key: f"{month(t):%Y-%m}", value_key: value_fn(t)} for t in months]


def make_response(records, **metadata):
    return {
        "result": {
            "series": [
                {"last_update_date": "2026-06-30", **metadata, "observations": records}
            ]
        }
    }


def make_envelope(data, indent=2, **params):
    return json.dumps(
        {"fetched_at": "1999-01-01", "params": params, "data": data}, indent=indent
    )


def archive(rng):
    record_a = '{"period_start":"2020-01","value":"1"}'
    record_b = '{"period_start":"2020-02","value":2.50}'
    # A and B are placeholders for record_a and record_b.
    payloads = [
        '{"a":{"rows":[{"PERIOD":"2020-01","Obs_Value":2}]}}',
        '{"rows":[B],"observations":[A]}',
        '{"z":[A],"a":[B]}',
        '{"series":[{"observations":[]},{"observations":[B]}]}',
        '{"observations":[],"rows":[A]}',
        '{"rows":[1,A]}',
        '{"series":[{"period_type":"M","observations":[A]}]}',
        '{"observations":[{"date":"2020-01","value":1}]}',
        '{"observations":{"a/b":[[],[A,B]]}}',
        '{"observations":[null,A]}',
        *("[A,7,[B],B]", "null", "5", "{}", "[]"),
        '[{"period_value":"2020-01"}]',
        '{"a.b":1,"a":{"b":2,"":[true,null,{}]}}',
        json.dumps(f"[{record_a}]"),
        '[{"period":"2020-03","value":1234567890123456789012.1234565},'
        '{"period":"2020-04","value":12345678901234567e3}]',
        '[{"value":1,"period":"2020-01"},{"period":"2020-02","value":true},{"period":"2020-03","value":["1"]}]',
        '{"result":{"series":[7,{"unit":5,"series_code":1,"observations":[A,"x",null,[A],B]},{"observations":A}]}}',
        '{"result":{"series":{"unit":"baht","observations":[A]}}}',
    ]
    payloads = [
        payload.replace("A", record_a).replace("B", record_b) for payload in payloads
    ]
    valid = f'{{"data":[{record_a}]}}'
    contents = [
        f'{{"params":[], "data" : {payload} , "note":"data"}}' for payload in payloads
    ]
    contents += [
        None,
        "",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
        "﻿" + valid,
    ]
    contents += ['{"data":NaN}', '{"Data":[]}', '{"data":"a\tb"}', f" \n{valid}\r\n"]
    contents += [valid.replace("data", "d\\u0061ta")]

    files = {}
    registry = [("nothing", 99, "cheque_value"), ("e1_cheque_v", 50, "cheque_value")]
    for index, content in enumerate(contents, 100):
        registry += [(f"shape{index}", index, "cheque_value")]
        files[f"shape{index}_2025-01-01.json"] = content
        files[f"shape{index}_2025-01-02.json"] = make_envelope(
            make_response(make_observations(range(72, 75)))
        )
    registry += [
        ("shape", 98, "mobile_value"),
        ("a.*[", 97, "cheque_value"),
        ("", 96, "other"),
        ("x_", 95, "other"),
    ]
    for name in ("a.*[_", "ab_1", "x_", "x__", "x", "x_\n_2025-01-01", "_2025-01-01"):
        files[f"{name}.json"] = make_envelope(make_observations([1]))

    for entity in (1, 2, 3):
        for metric in METRICS:
            prefix = f"e{entity}_{metric}"
            registry += [(prefix, entity, metric), (f"{prefix}_p", entity, metric)]
            for suffix in (
                "p1_2025-01-01",
                "p10_2025-03-01",
                "p2_2025-02-01",
                "p2_2026-07-01",
                "p3_2025-02-30",
            ):
                start = rng.randrange(40, 70)
                records = make_observations(
                    range(start, start + 14),
                    lambda t: rng.choice([*EDGE_CASE_VALUES[:-3], *[t] * 40]),
                )
                records += [
                    {"period_start": rng.choice(EDGE_CASE_PERIODS), "value": 1},
                    {"ref_period": "2020-01"},
                ]
                unit = rng.choice(
                    ["billion baht", " BILLION baht ", "\tbillion baht", "  ", None, 9]
                )
                files[f"{prefix}_{suffix}.json"] = make_envelope(
                    make_response(records, unit=unit, series_code="ก"), keyword=1
                )
            files[f"{prefix}_z_2025-01-01.json"] = make_envelope(
                make_observations([99], period_key="Period_Start")
            )
            for extension in ("json.tmp", "JSON"):
                files[f"{prefix}_a_2025-01-01.{extension}"] = make_envelope(
                    make_observations([0])
                )
    files["e2_mobile_value_p2_2026-07-01.json"] = files["lost_2026-07-01.json"] = valid[
        :20
    ]

    for index, (size, end) in enumerate(
        [(119, "2026-06"), (120, "2023-12-31"), (120, " 2024-01"), (130, None)]
    ):
        records_desc = make_observations(range(size))[::-1]
        files[f"long{index}.json"] = make_envelope(
            records_desc, series_code=index or "L", end_period=end
        )
    refetches = [
        '{"a":1,"b":"é"}',
        '{ "a": 1.0,\n"b": "\\u00e9" }',
        '{"b":"é","a":1}',
        '{"b":"é","a":"1"}',
        "{",
        "[0]",
    ]
    for day, data in enumerate(
        [*refetches, "[-0.0]", "[false]", "[0]", '["a b"]', '["ab"]'], 10
    ):
        files[f"repeat_2025-01-{day}.json"] = f'{{"fetched_at":{day},"data":{data}}}'

    def make_search(*codes):
        matches = [
            code and {"series_code": code, "series_name": code} for code in codes
        ]
        return make_envelope({"result": {"matches": matches}})

    files |= {
        "search_a_2025-01-01.json": make_search("old"),
        "search_a_2025-01-02.json": make_search(None, "S1", 5, "S2", "S1"),
    }
    files |= {
        "search_a_2025-01-03.json": "{",
        "search_2025-01-01.json": make_search("no"),
    }
    files |= {"search__2025-01-01.json": make_search("s1")}
    files |= {
        "search_B_2025-01-01.json": make_search(*[f"S{index}" for index in range(100)])
    }
    files |= {
        "search_c_2025-01-01.json": make_search("gone"),
        "search_c_2025-01-02.json": make_envelope({"result": None}),
    }
    return {"raw_files": list(files.items()), "metric_registry": registry}


def make_request_tables(rng):
    start, end = date(2014, 1, 1), date(2026, 6, 30)
    names = [f"e{entity}_{metric}_p2" for entity in (1, 2) for metric in METRICS]
    edge_case_names = [
        "../up",
        "a/b:c",
        "_hidden",
        ".dot",
        "100%+ ก",
        "",
        "clash",
        "lost",
        *(f"r{n}" for n in range(60)),
    ]
    series_list = [(name, "S1", start, end) for name in names + edge_case_names] + [
        ("leap", "S2", date(1996, 2, 29), date(2026, 2, 27)),
        ("day", "S2", end, end),
        ("edge", "S2", start, date(2024, 1, 1)),
        ("ages", "S2", date(1, 1, 31), date(9999, 12, 31)),
        ("reversed", "S2", end, start),
        ("no_code", None, start, end),
        ("no_date", "S2", None, end),
    ]
    keywords = [
        ("clash", 'a "b" & \\c'),
        ("series_catalog", " ก "),
        ("search_null", None),
        ("search_empty", ""),
    ]
    keywords += [
        (f"search_{n}", word)
        for n, word in enumerate(["CHÈQUE", "chèque ", "s cleared", "%", "😀x", "\t"])
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "0",
        '"\\u0e01 \\\\u0e01"',
        '{"b":1.10,"a":[1e400]}',
        '{"a":1,"a":1}',
    ]
    bodies += [
        "{'a':1}",
        "NaN",
        '{"a":1} x',
        '{"a":1}]',
        "1,2",
        '1,"x":2',
        '{"a":',
        "<html>" + "\U0001f600" * 600,
    ]

    def make_reply_rows(name, attempt, status, body):
        timestamp = datetime(2026, 7, 1, 1) + timedelta(
            seconds=rng.choice([0, 599, 600, 4000, -86400])
        )
        return [
            (name, attempt, timestamp, status, rng.choice([None, 5, 2**31 - 1]), body)
        ] * rng.choice([1, 1, 2])

    replies = make_reply_rows("stranger", 1, 200, "{}")
    for name in [
        *names,
        *edge_case_names[:7],
        "series_catalog",
        "search_null",
        "no_code",
        "no_date",
        "ages",
    ]:
        replies += make_reply_rows(
            name,
            2,
            200,
            json.dumps(
                make_response(make_observations(range(80, 100), lambda t: rng.random()))
            ),
        )
    for name in edge_case_names[8:]:
        for attempt in rng.sample(range(5), 3):
            status = rng.choice([200, 200, 302, 399, 400, 599, 600, None])
            replies += make_reply_rows(name, attempt, status, rng.choice(bodies))
    return {
        "series_list": series_list,
        "search_keywords": keywords,
        "api_replies": replies,
    }


def catalog_responses(rng):
    titles = [
        None,
        "",
        7,
        " Chèques cleared",
        "CHÈQUES  cleared",
        "100% ก",
        'A "b" & \\c',
        "a\n😀x\t",
    ]

    def make_categories(depth):
        nodes = [
            {
                "category": rng.choice([None, 3, "", *"ABCDEFGH"]),
                "title": rng.choice(titles),
                rng.choice(["children", "children", "Children"]): (
                    make_categories(depth - 1) if depth else {"title": "x"}
                ),
            }
            for _ in range(rng.randint(0, 3))
        ]
        return rng.choice([nodes, [None, *nodes, [{"category": "decoy"}]]])

    invalid_bodies = [
        None,
        "",
        '{"result": {"categories": [',
        '{"result": {"categories": {}}}',
        '{"error": 1}',
    ]
    responses = []
    for entity in range(1, 9):
        trees = [
            json.dumps({"result": {"categories": make_categories(3)}}) for _ in range(3)
        ]
        for day in range(1, 8):
            responses += [
                (entity, date(2025, 1, day), rng.choice(trees * 3 + invalid_bodies))
            ] * rng.choice([1, 2])
    return responses
