"""Fields of JSON lines against a plain Python count. All lines are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from keelson.sources.json_schema import load_json_table

KINDS = {bool: "BOOLEAN", str: "STRING", list: "ARRAY", dict: "STRUCT", float: "DOUBLE", int: "BIGINT"}


def plain_fields(lines: list[str]) -> dict[str, tuple[str, int]]:
    found: dict = {}

    def visit(objects: list[dict], pointer: str) -> None:
        values = defaultdict(list)
        for o in objects:
            for name, v in o.items():
                values[name].append(v)
        for name, all_values in values.items():
            filled = [v for v in all_values if v is not None]
            kinds = {KINDS[type(v)] if not isinstance(v, int) or isinstance(v, bool) or -(2**63) <= v < 2**63 else "DOUBLE" for v in filled}
            kind = "DOUBLE" if kinds == {"BIGINT", "DOUBLE"} else kinds.pop() if len(kinds) == 1 else "STRING"
            own = f"{pointer}/{name.replace('~', '~0').replace('/', '~1')}"
            found[own] = (kind, len(filled))
            if kind == "STRUCT":
                visit(filled, own)

    objects = []
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            objects.append(value)
    visit(objects, "")
    return found


def loaded(spark, tmp_path, lines: list[str]):
    table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    return load_json_table(table, str(tmp_path / "out"))


def test_fields_of_random_objects(spark, tmp_path) -> None:
    draw = random.Random(4)

    def value(depth: int = 0):
        plain = [1, -5, 2**62, 10**20, 1.5, 1e30, True, None, "7", "é", [], [1, "a"], [{"x": 1}]]
        return draw.choice(plain) if depth > 2 or draw.random() < 0.7 else {k: value(depth + 1) for k in draw.sample("abc", 2)}

    steady = [{"n": k, "o": {"p": {"q": k / 4}, "r": None}, "a b": "x", "c/d~e": k, "`": 1, "": 2, "list": [{"z": k}]} for k in range(20)]
    mixed = [{k: value() for k in draw.sample("uvwxyz", 3)} for _ in range(60)]
    lines = [json.dumps(o) for o in [*steady, *mixed, {"rare": {"deep": False}}, {}]] + ["", "[1]", '{"cut": ', "3", json.dumps(steady[0])]
    got = loaded(spark, tmp_path, lines)
    assert {r["field"]: (r["type"], r["filled"]) for r in got.fields.collect()} == plain_fields(lines)
    assert got.records.count() == 83
    assert {r["line"] for r in got.quarantine.collect()} == {"[1]", '{"cut": ', "3"}
    first = got.records.where("`a b` is not null and n = 3").first()
    assert (first["o"]["p"]["q"], first["c/d~e"], first["rare"], first["list"][0]["z"]) == (0.75, 3, None, 3)


def test_names_that_clash(spark, tmp_path) -> None:
    got = loaded(spark, tmp_path, ['{"Id": 1, "id": "x", "outcome": 2, "line": {"A": 1, "a": 2}}', '{"Id": 3, "e": {}}'])
    assert sorted(map(tuple, got.fields.collect())) == [
        ("/Id", "BIGINT", 2), ("/e", "STRUCT", 1), ("/id", "STRING", 1), ("/line", "STRUCT", 1),
        ("/line/A", "BIGINT", 1), ("/line/a", "BIGINT", 1), ("/outcome", "BIGINT", 1),
    ]
    assert got.records.columns == ["Id", "e", "id_", "line", "outcome_"]
    assert got.records.where("id_ = 'x'").first()["line"].asDict() == {"A": 1, "a_": 2}


def test_no_objects(spark, tmp_path) -> None:
    got = loaded(spark, tmp_path, ["", "no json", "{}"])
    assert got.fields.isEmpty() and got.records.count() == 1
    assert [tuple(r) for r in got.quarantine.collect()] == [(1, "no json")]
