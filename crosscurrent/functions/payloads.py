"""Extract records and fields from decoded API responses, whose schema is undocumented."""

import re
from collections.abc import Sequence
from typing import Any, NamedTuple

# The key of a response's record list, and the substrings that identify the period and value fields.
RECORD_LIST_KEY = "observations"
PERIOD_KEYWORD = "period"
VALUE_KEYWORD = "value"

# Up to this many candidate keys, reading each from every record is faster than sparse extraction.
_FEW_KEYS = 8


def at(node: Any, *path: str | int, kind: type = str) -> Any:
    """Return the value at a path of keys and indexes if its type is exactly ``kind``, else ``None``."""
    for segment in path:
        if isinstance(segment, str):
            node = node.get(segment) if isinstance(node, dict) else None
        else:
            node = (
                node[segment]
                if isinstance(node, list) and segment < len(node)
                else None
            )
    return node if type(node) is kind else None


def find_key(record: Any, keyword: str) -> str | None:
    """Return the record's first key that contains ``keyword`` when lowercased, or ``None``."""
    matches = (
        [name for name in record if keyword in name.lower()]
        if isinstance(record, dict)
        else []
    )
    return matches[0] if matches else None


def could_be_key(name: str) -> bool:
    """Check whether a field name is a candidate period key or value key."""
    return PERIOD_KEYWORD in name.lower() or VALUE_KEYWORD in name.lower()


def locate_records(data: Any) -> tuple[str | None, list]:
    """Return the path and elements of a response's first non-empty record list, or ``(None, [])``.

    A record list is either a list named ``observations``, in which case its siblings are not searched,
    or a list whose first element is an object with a period key.
    """
    stack = [("", data, False)]
    while stack:
        path, node, is_named_list = stack.pop()
        if not node or not isinstance(node, (dict, list)):
            continue
        if is_named_list or find_key(at(node, 0, kind=dict), PERIOD_KEYWORD):
            return path, node
        has_list = at(node, RECORD_LIST_KEY, kind=list) is not None
        child_keys = (
            [RECORD_LIST_KEY]
            if has_list
            else node if isinstance(node, dict) else range(len(node))
        )
        stack.extend(
            (f"{path}/{key}", node[key], has_list) for key in reversed(child_keys)
        )
    return None, []


def extract_cells(records: list, key: str | None) -> list[str | None]:
    """Return each record's value for ``key`` if it is a string or a ``JsonNumber``, else ``None``."""
    return [
        (
            cell
            if type(record) is dict and isinstance(cell := record.get(key), str)
            else None
        )
        for record in records
    ]


def extract_candidate_key_cells(
    records: list,
) -> dict[str, list[tuple[int, list[str | None]]]]:
    """Apply ``extract_cells`` to each candidate key, returning runs of (records skipped, following cells).

    Output size is linear in the number of fields present, even if every record has different field names.
    """
    names = sorted(
        filter(
            could_be_key,
            set().union(*[record for record in records if type(record) is dict]),
        )
    )
    if len(names) <= _FEW_KEYS:
        return {name: [(0, extract_cells(records, name))] for name in names}
    runs = {name: [] for name in names}
    run_ends = dict.fromkeys(names, 0)
    for position, record in enumerate(records):
        for name in record if type(record) is dict else ():
            if name in runs:
                runs[name].append(
                    (position - run_ends[name], extract_cells([record], name))
                )
                run_ends[name] = position + 1
    return runs


class Layout(NamedTuple):
    """User-specified record paths, such as ``result.pages[0].rows``, and period and value field names.

    Candidates in each list are tried in order, and names must match exactly.
    """

    record_paths: Sequence[str]
    period_names: Sequence[str]
    value_names: Sequence[str]

    def read(self, data: Any) -> list[tuple[str | None, str | None]]:
        """Return each record's period and value cells from the first record path with a non-empty list."""
        for path in self.record_paths:
            segments = [
                name or int(index)
                for index, name in re.findall(r"\[([0-9]+)\]|([^.\[]+)", path)
            ]
            if records := at(data, *segments, kind=list):
                return [
                    (
                        _first_cell(record, self.period_names),
                        _first_cell(record, self.value_names),
                    )
                    for record in records
                ]
        return []


def _first_cell(record: Any, names: Sequence[str]) -> str | None:
    cell = (
        next((record[name] for name in names if name in record), None)
        if type(record) is dict
        else None
    )
    return cell if isinstance(cell, str) else None
