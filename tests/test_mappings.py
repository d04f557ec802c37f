"""Load specs follow the declarative field mapping and refuse mappings they cannot load."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from arenaflow.specs import LOADS, MappingError, specs_from_mappings
from tests.conftest import data_root


def mapping_rows() -> list[dict]:
    return pq.read_table(f"{data_root()}/sf0.01/field_mappings.parquet").to_pylist()


def test_the_shipped_mapping_gives_the_library_specs():
    assert specs_from_mappings(mapping_rows()) == LOADS


def test_repeated_rows_count_once():
    rows = mapping_rows()
    assert specs_from_mappings(rows + rows[:5]) == LOADS


def test_a_renamed_api_field_only_needs_a_new_mapping_row():
    rows = [dict(r, source_field="display_name") if (r["table_name_source"], r["target_field"]) == ("pro_players", "nick")
            else r for r in mapping_rows()]
    nick = {f.target: f for f in specs_from_mappings(rows)["pro_players"].fields}["nick"]
    assert nick.source == "display_name" and nick.kind == "string"


def test_without_the_transformation_the_epoch_stays_a_number():
    rows = [dict(r, transformation=None) if r["target_field"] == "start_time" else r for r in mapping_rows()]
    start = {f.target: f for f in specs_from_mappings(rows)["pro_matches"].fields}["start_time"]
    assert start.kind == "bigint"


@pytest.mark.parametrize("change", ["untyped_column", "missing_column", "unknown_rule", "other_table"])
def test_unloadable_mappings_stop_the_load(change):
    rows = mapping_rows()
    first = next(r for r in rows if r["table_name_source"] == "teams" and r["target_field"] == "rating")
    if change == "untyped_column":
        rows.append(dict(first, source_field="tag", target_field="tag"))
    elif change == "missing_column":
        rows.remove(first)
    elif change == "unknown_rule":
        rows[rows.index(first)] = dict(first, transformation="uppercase")
    else:
        rows[rows.index(first)] = dict(first, table_name_dwh="leagues_dict")
    with pytest.raises(MappingError):
        specs_from_mappings(rows)
