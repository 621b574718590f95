"""Slow, row-by-row reference implementations of the archive and ingest queries, which SQL cannot express.

Each takes the input tables as lists of dicts and returns the expected rows as tuples. This module
is independent of the library under test.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import pairwise

RUN_DAY = "2026-07-01"
WIDE_METRICS = ["cheque_volume", "cheque_value", "mobile_volume", "mobile_value"]
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
INVALID = object()


def period_of(cell):
    match = isinstance(cell, str) and re.fullmatch(
        r"(\d{4})-(\d\d)(?:-(\d\d))?", cell.strip(WHITESPACE), re.ASCII
    )
    try:
        return date(int(match[1]), int(match[2]), int(match[3] or 1)) if match else None
    except ValueError:
        return None


def value_of(cell):
    text = (
        str(cell).replace(",", "").strip(WHITESPACE)
        if isinstance(cell, (str, Decimal))
        else ""
    )
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        or Decimal(text).copy_abs() > 10**22
    ):
        return None
    value = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP, Context(prec=40))
    return value if value.copy_abs() < 10**22 else None


def parse_json(text, **hooks):
    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=int, **hooks
        )
    except (TypeError, ValueError):
        return INVALID


def normalize_json(text):
    """Normalize JSON for comparison, ignoring formatting but preserving values and their order."""

    def serialize(node):
        if isinstance(node, dict):
            return (
                "{"
                + ",".join(f"{key!r}:{serialize(value)}" for key, value in node.items())
                + "}"
            )
        if isinstance(node, list):
            return "[" + ",".join(map(serialize, node)) + "]"
        return str(Fraction(node)) if isinstance(node, Decimal) else repr(node)

    node = parse_json(text) if isinstance(text, str) else text
    return text if node is INVALID else serialize(node)


def parse_readable_envelopes(files):
    decoded = {file["file_name"]: parse_json(file["content"]) for file in files}
    return {
        name: envelope
        for name, envelope in decoded.items()
        if isinstance(envelope, dict) and "data" in envelope
    }


def get_nested(node, *path, kind=object):
    for key in path:
        if not isinstance(node, list if isinstance(key, int) else dict):
            return None
        node = (node if isinstance(node, dict) else dict(children(node))).get(key)
    return node if isinstance(node, kind) else None


def children(node):
    return (
        node.items()
        if isinstance(node, dict)
        else enumerate(node) if isinstance(node, list) else ()
    )


def walk_json(node, path=()):
    yield path, node
    for key, child in children(node):
        yield from walk_json(child, (*path, key))


def detect_record_keys(record):
    keys = list(record) if isinstance(record, dict) else []
    return tuple(
        ([key for key in keys if substring in key.lower()] + [None])[0]
        for substring in ("period", "value")
    )


def find_records(envelope):
    """Return the path and contents of the first record list in document order.

    An ``observations`` list, even an empty one, shadows all other lists under its parent.
    """
    nodes = dict(walk_json(envelope["data"]))
    obs_paths = {
        path
        for path, node in nodes.items()
        if path[-1:] == ("observations",) and isinstance(node, list)
    }
    for path, node in nodes.items():
        if (
            isinstance(node, list)
            and node
            and (path in obs_paths or detect_record_keys(node[0])[0])
        ):
            if not any(
                path != obs_path and path[: len(obs_path) - 1] == obs_path[:-1]
                for obs_path in obs_paths
            ):
                return "".join(f"/{key}" for key in path), node
    return None, []


def parse_file_name(file_name):
    match = re.fullmatch(r"(.+)_(\d{4}-\d\d-\d\d)\.json", file_name, re.DOTALL)
    return (match[1], period_of(match[2])) if match and period_of(match[2]) else None


def file_names_by_series(tables):
    """Return the sorted file names for each registered series."""
    series_files = defaultdict(set)
    for row in tables["metric_registry"]:
        pattern = re.compile(re.escape(row["prefix"]) + r".*_.*\.json", re.DOTALL)
        names = (file["file_name"] for file in tables["raw_files"])
        series_files[row["entity_id"], row["metric"]].update(
            filter(pattern.fullmatch, names)
        )
    return {series: sorted(names) for series, names in series_files.items()}


def files_with_records(tables):
    """Return records grouped by series and file, in file name order, skipping files with no records."""
    records = {
        name: find_records(envelope)[1]
        for name, envelope in parse_readable_envelopes(tables["raw_files"]).items()
    }
    return {
        series: {name: records[name] for name in names if records.get(name)}
        for series, names in file_names_by_series(tables).items()
    }


def build_long_table(tables, own_keys=False):
    observations = {}
    for series, files in files_with_records(tables).items():
        for name, records in files.items():
            period_key, value_key = detect_record_keys(
                records[0] if own_keys else files[min(files)][0]
            )
            for pos, record in enumerate(records):
                period = period_of(get_nested(record, period_key))
                value = value_of(get_nested(record, value_key))
                if period and value is not None:
                    observations.setdefault((*series, period), (value, name, pos))
    return [(*key, *observation) for key, observation in observations.items()]


def clean_with_quarantine(tables):
    return build_long_table(tables)


def stream_archive_to_long(tables):
    return [row[:-1] for row in build_long_table(tables, own_keys=True)]


def clean_rebuild_tables(tables):
    excluded_entities = {issue[0] for issue in structural_issues(tables)}
    wide = defaultdict(dict)
    for entity, metric, period, value, *_ in build_long_table(tables):
        if entity not in excluded_entities and metric in WIDE_METRICS:
            wide[entity, period][metric] = value
    return [(*key, *map(values.get, WIDE_METRICS)) for key, values in wide.items()]


def structural_issues(tables):
    envelopes = parse_readable_envelopes(tables["raw_files"])
    files_by_series = files_with_records(tables)
    for series, names in file_names_by_series(tables).items():
        files = files_by_series[series]
        if not names:
            yield *series, "no_files", None
        for name in set(names) - set(files):
            yield *series, "no_records" if name in envelopes else "unreadable", name
        if files and None in detect_record_keys(files[min(files)][0]):
            yield *series, "no_keys", min(files)


def locate_observations(tables):
    envelopes = parse_readable_envelopes(tables["raw_files"])
    for name in (file["file_name"] for file in tables["raw_files"]):
        path, records = find_records(envelopes.get(name, {"data": None}))
        yield name, (
            "found" if records else "none" if name in envelopes else "unreadable"
        ), path, len(records)


def detect_fields(tables):
    for series, files in files_with_records(tables).items():
        if files:
            keys = detect_record_keys(files[min(files)][0])
            records = [
                record for file_records in files.values() for record in file_records
            ]
            n_drifted_files = sum(
                detect_record_keys(file_records[0]) != keys
                for file_records in files.values()
            )
            n_missing_keys = sum(
                not (isinstance(record, dict) and set(keys) <= set(record))
                for record in records
            )
            yield *series, min(files), *keys, len(files), len(
                records
            ), n_drifted_files, n_missing_keys


def flatten_all_series(tables):
    for name, envelope in parse_readable_envelopes(tables["raw_files"]).items():
        all_series = (
            get_nested(envelope, "data", "result", "series", kind=list)
            if name.endswith(".json")
            else None
        )
        for series_index, series in children(all_series):
            series_key = name, series_index
            labels = get_nested(series, "series_code", kind=str), get_nested(
                series, "unit", kind=str
            )
            for pos, record in children(get_nested(series, "observations", kind=list)):
                yield *series_key, pos, *labels, period_of(
                    get_nested(record, "period_start")
                ), value_of(get_nested(record, "value"))


def truncated_responses(tables):
    for name, envelope in parse_readable_envelopes(tables["raw_files"]).items():
        records, end = find_records(envelope)[1], period_of(
            get_nested(envelope, "params", "end_period")
        )
        if name.endswith(".json") and len(records) >= 120 and end:
            periods = [
                period_of(get_nested(record, detect_record_keys(records[0])[0]))
                for record in records
            ]
            last = max(filter(None, periods), default=end)
            if last < end:
                next_start = last + timedelta(1)
                yield name, get_nested(
                    envelope, "params", "series_code", kind=str
                ), len(records), last, next_start, end


def unit_check(tables):
    envelopes = parse_readable_envelopes(tables["raw_files"])
    expected_units = {
        row["metric"]: row["unit"].strip(" ").lower() for row in tables["metric_units"]
    }
    for series, names in file_names_by_series(tables).items():
        files_by_unit = defaultdict(list)
        expected = expected_units.get(series[1])
        for name in filter(envelopes.get, names):
            unit = (
                get_nested(
                    envelopes[name], "data", "result", "series", 0, "unit", kind=str
                )
                or ""
            )
            files_by_unit[unit.strip(" ").lower() or None].append(name)
        for unit, files in files_by_unit.items():
            status = (
                "unknown"
                if None in (unit, expected)
                else "match" if unit == expected else "mismatch"
            )
            yield *series, unit, expected, status, len(files), min(files), max(files)


def search_series_candidates(tables):
    latest, hits = {}, defaultdict(list)
    for name, envelope in sorted(parse_readable_envelopes(tables["raw_files"]).items()):
        if parse_file_name(name) and parse_file_name(name)[0].startswith("search_"):
            latest[parse_file_name(name)[0]] = (
                get_nested(envelope, "data", "result", "matches", kind=list) or []
            )
    for dataset, matches in latest.items():
        for rank, match in enumerate(matches, 1):
            hits[get_nested(match, "series_code", kind=str)].append(
                (rank, dataset, get_nested(match, "series_name", kind=str))
            )
    known_codes = {row["series_code"] for row in tables["series_list"]}
    for code in hits.keys() - {None}:
        searches, (rank, dataset, name) = {hit[1] for hit in hits[code]}, min(
            hits[code]
        )
        yield code, name, len(searches), rank, dataset, all(
            len(latest[s]) >= 100 for s in searches
        ), code in known_codes


def payload_path_profile(tables):
    types = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
        type(None): "null",
    }
    path_counts = defaultdict(Counter)
    for name, envelope in parse_readable_envelopes(tables["raw_files"]).items():
        for segments, node in walk_json(envelope["data"]):
            path = "$" + "".join(
                "[]" if isinstance(segment, int) else f".{segment}"
                for segment in segments
            )
            path_counts[path, types[type(node)]][name] += 1
    return [
        (*key, files.total(), len(files), min(files))
        for key, files in path_counts.items()
    ]


def archive_unchanged_fetches(tables):
    last_change = {}
    for name, envelope in sorted(parse_readable_envelopes(tables["raw_files"]).items()):
        if parse_file_name(name):
            (dataset, day), data = parse_file_name(name), normalize_json(
                [envelope["data"]]
            )
            if last_change.get(dataset, [None])[0] != data:
                last_change[dataset] = data, day
            yield name, dataset, day, last_change[dataset][1] != day, last_change[
                dataset
            ][1]


def archive_compaction(tables):
    for name, envelope in parse_readable_envelopes(tables["raw_files"]).items():
        if parse_file_name(name):
            param_keys = ("series_code", "start_period", "end_period", "keyword")
            params = [
                get_nested(envelope, "params", key, kind=str) for key in param_keys
            ]
            yield name, *parse_file_name(name), *params, normalize_json(
                [envelope["data"]]
            )[1:-1]


def requests(tables):
    """Yield each dataset with its request parameters and the outcome, number, status and body of its final attempt."""
    request_params = {"series_catalog": {}}
    for row in tables["series_list"]:
        dates = {
            name: row[name] and row[name].isoformat()
            for name in ("start_period", "end_period")
        }
        request_params[row["dataset"]] = {
            "series_code": row["series_code"],
            **dates,
            "sort_by": "asc",
        }
    request_params.update(
        {
            row["dataset"]: {"keyword": row["keyword"]}
            for row in tables["search_keywords"]
        }
    )
    replies = {
        (row["dataset"], row["attempt"]): (row["status"], row["body"])
        for row in tables["api_replies"]
    }
    for dataset, params in request_params.items():
        outcome = "exhausted"
        for attempt in (1, 2, 3):
            status, body = replies.get((dataset, attempt), (None, None))
            if status is not None and not 400 <= status <= 599:
                outcome = "not_json" if parse_json(body) is INVALID else "ok"
                break
        yield dataset, params, outcome, attempt, status, body


def fetch_outcomes(tables):
    for dataset, _, outcome, attempts, status, body in requests(tables):
        yield dataset, outcome, attempts, status, (
            body and body[:500] if outcome == "not_json" else None
        )


def archive_after_ingest(tables):
    files = {
        file["file_name"]: ("kept", None, file["content"])
        for file in tables["raw_files"]
    }
    for dataset, params, outcome, attempts, _, body in requests(tables):
        name = f"{dataset}_{RUN_DAY}.json"
        if outcome == "ok":
            content = f'{{"fetched_at": "{RUN_DAY}", "params": {json.dumps(params)}, "data": {body}}}'
            files[name] = "replaced" if name in files else "added", attempts, content
    return files


def ingest_raw_archive(tables):
    for name, (action, attempts, content) in archive_after_ingest(tables).items():
        yield name, action, attempts, (
            content if action == "kept" else normalize_json(content)
        )


def ingest_resume_after_stop(tables):
    names = {file["file_name"] for file in tables["raw_files"]}
    envelopes = parse_readable_envelopes(tables["raw_files"])
    for dataset, _, outcome, attempts, *_ in requests(tables):
        name = f"{dataset}_{RUN_DAY}.json"
        fetched = outcome == "ok"
        if name in envelopes:
            yield dataset, "done", 0, False
        else:
            yield dataset, (
                "fetched" if fetched else "failed"
            ), attempts, fetched and name in names


def rounded_ratio(numerator, divisor, factor, places, offset=0):
    """Compute ``factor * (numerator / divisor - offset)`` with exact fractions, rounding half away from zero."""
    if numerator is None or not divisor:
        return None
    scaled = factor * (Fraction(numerator) / Fraction(divisor) - offset) * 10**places
    return int(scaled + Fraction(1 if scaled > 0 else -1, 2)) / 10**places


def refresh_end_to_end(tables):
    files = [
        {"file_name": name, "content": file[2]}
        for name, file in archive_after_ingest(tables).items()
    ]
    yearly_rows = defaultdict(list)
    crossovers = {}
    prev_sums_by_entity = {}
    for entity, period, *values in sorted(
        clean_rebuild_tables({**tables, "raw_files": files}), key=lambda row: row[:2]
    ):
        yearly_rows[entity, period.year].append(values)
        if None not in values[1::2] and values[3] > values[1]:
            crossovers.setdefault(entity, period)
    for (entity, year), rows in yearly_rows.items():
        non_null_values = [
            [Fraction(value) for value in column if value is not None]
            for column in zip(*rows)
        ]
        sums = [sum(column) if column else None for column in non_null_values]
        prev_sums, prev_sums_by_entity[entity] = (
            prev_sums_by_entity.get(entity, [None] * 4),
            sums,
        )
        growth = [
            value
            for i in (0, 2)
            for value in (
                sums[i],
                rounded_ratio(sums[i], prev_sums[i], 100, 2, offset=1),
            )
        ]
        avg_ticket_sizes = [
            rounded_ratio(sums[i + 1], sums[i], 10**6, 0) for i in (0, 2)
        ]
        yield entity, year, len(rows), *growth, *avg_ticket_sizes, crossovers.get(
            entity
        )


def live_api_backfill(tables):
    replies = {name: (outcome, body) for name, _, outcome, *_, body in requests(tables)}
    for row in tables["series_list"]:
        name, code, start, end = row.values()
        if None in (code, start, end) or start > end:
            yield name, code, "unusable", 0, 0, 0, None, None
            continue
        failed = replies[name][0] != "ok"
        records = (
            [] if failed else find_records({"data": parse_json(replies[name][1])})[1]
        )
        periods = [
            period
            for record in records
            if (
                period := period_of(
                    get_nested(record, detect_record_keys(records[0])[0])
                )
            )
        ]
        first = min(periods, default=None)
        last = max(periods, default=None)
        truncated = len(records) >= 120 and (last is None or last < end)
        follow_ups = int(truncated and last is not None and last > start)
        state = "incomplete" if failed or truncated else "complete"
        yield name, code, state, 1 + follow_ups, follow_ups, failed + follow_ups, first, last


def strict_run_gate(tables):
    files = [
        {"file_name": name, "content": file[2]}
        for name, file in archive_after_ingest(tables).items()
    ]
    issues = Counter(
        issue[0] for issue in structural_issues({**tables, "raw_files": files})
    )
    outcomes = {
        f"{dataset}_{RUN_DAY}.json": (dataset, outcome)
        for dataset, _, outcome, *_ in requests(tables)
    }
    files_by_entity = defaultdict(set)
    for (entity, _), names in file_names_by_series(
        {**tables, "raw_files": [{"file_name": name} for name in outcomes]}
    ).items():
        files_by_entity[entity].update(names)
    if unmatched_files := set(outcomes).difference(*files_by_entity.values()):
        files_by_entity[None] = unmatched_files
    passed = not issues and all(outcome == "ok" for _, outcome in outcomes.values())
    for entity, names in files_by_entity.items():
        failed = [
            dataset for dataset, outcome in map(outcomes.get, names) if outcome != "ok"
        ]
        status = "fetch_failed" if failed else "broken" if issues[entity] else "ready"
        yield entity, len(names), len(failed), min(failed, default=None), issues[
            entity
        ], status, passed


def clean_declared_layouts(tables):
    paths = [
        ("series", 0, "observations"),
        ("series", 0, "rows"),
        ("sheet", "rows"),
        ("pages", 0, 0, "table"),
    ]
    paths.append(("rows",))
    envelopes = parse_readable_envelopes(tables["raw_files"])
    observations = {}

    def get_field(record, aliases):
        return (
            [
                record[name]
                for name in aliases.split()
                if isinstance(record, dict) and name in record
            ]
            + [None]
        )[0]

    for series, names in file_names_by_series(tables).items():
        for name in names:
            candidates = (
                get_nested(envelopes.get(name), "data", "result", *path, kind=list)
                for path in paths
            )
            for pos, record in enumerate(next(filter(None, candidates), [])):
                period = period_of(
                    get_field(record, "period_start PERIOD ref_period date")
                )
                value = value_of(get_field(record, "value Obs_Value obs_value amount"))
                if period and value is not None:
                    observations.setdefault((*series, period), (value, name, pos))
    return [(*key, *observation) for key, observation in observations.items()]


def category_trees(tables):
    """Return the path from the root to each category in valid responses, by entity and ascending fetch date."""

    def walk_categories(nodes, parent_path):
        for index, node in children(nodes):
            if isinstance(node, dict):
                path = [
                    *parent_path,
                    (
                        str(index + 1),
                        get_nested(node, "category", kind=str),
                        get_nested(node, "title", kind=str),
                    ),
                ]
                yield path
                yield from walk_categories(
                    get_nested(node, "children", kind=list), path
                )

    trees = defaultdict(dict)
    for row in sorted(tables["catalog_responses"], key=lambda row: row["fetched_at"]):
        if (
            roots := get_nested(
                parse_json(row["body"]), "result", "categories", kind=list
            )
        ) is not None:
            trees[row["entity_id"]][row["fetched_at"]] = [
                tuple(zip(*path)) for path in walk_categories(roots, [])
            ]
    return trees


def catalog_categories(tables):
    for entity, snapshots in category_trees(tables).items():
        day = max(snapshots)
        n_children = Counter(positions[:-1] for positions, _, _ in snapshots[day])
        for positions, codes, titles in snapshots[day]:
            node_fields = (
                ".".join(positions),
                codes[-1],
                titles[-1],
                (None, *codes)[-2],
                len(positions),
            )
            yield entity, day, *node_fields, " > ".join(
                title or "" for title in titles
            ), n_children[positions]


def catalog_changes(tables):
    change_types = {
        (True, False): "renamed",
        (False, True): "moved",
        (True, True): "renamed_and_moved",
    }
    for entity, snapshots in category_trees(tables).items():
        for prev_day, day in pairwise(snapshots):
            old, new = (
                {
                    codes[-1]: (titles[-1], (None, *codes)[-2])
                    for _, codes, titles in reversed(snapshots[fetched_at])
                }
                for fetched_at in (prev_day, day)
            )
            for code in (old.keys() | new.keys()) - {None}:
                titles, parents = zip(
                    old.get(code, (None, None)), new.get(code, (None, None))
                )
                change = change_types.get(
                    (titles[0] != titles[1], parents[0] != parents[1])
                )
                if change := (
                    "added"
                    if code not in old
                    else "removed" if code not in new else change
                ):
                    yield entity, day, code, prev_day, change, *titles, *parents


def keyword_catalog_matches(tables):
    categories = [
        (row[6], row[4], row[0])
        for row in catalog_categories(tables)
        if row[4] is not None
    ]
    for row in tables["search_keywords"]:
        keyword = (row["keyword"] or "").strip(" ").lower()
        hits = [
            category
            for category in categories
            if keyword and keyword in category[1].lower()
        ]
        yield *row.values(), len(hits), len({hit[2] for hit in hits}), *min(
            hits, default=(None, None)
        )[:2]
