"""Warehouse table definitions: which source feeds which table, with typed columns and keys.

The field names follow the declarative field mapping of the load (source
field -> target column). Types and keys are this library's: the mapping
declares names only. Two keys differ from the declared ``unique_field``:

* ``pro_players_heroes_dim`` is keyed by (account_id, hero_id); keyed by
  account_id alone it would keep one hero per player.
* ``heroes_matchups_dim`` keeps the requested hero as ``parent_hero_id`` and is
  keyed by (parent_hero_id, hero_id); otherwise rows of different requested
  heroes would collide.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    target: str      # warehouse column
    source: str      # record field; "<id>" is the id the request was made for
    kind: str        # bigint | double | string | boolean | json | bigint_array | epoch


@dataclass(frozen=True)
class SourceLoad:
    source: str              # api source (table_name of responses and packages)
    table: str               # warehouse table
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    declared_key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.target for f in self.fields]

    def sql_schema(self) -> str:
        types = {"bigint": "bigint", "double": "double", "string": "string", "boolean": "boolean",
                 "json": "string", "bigint_array": "array<bigint>", "epoch": "timestamp_ntz"}
        return ", ".join(f"{f.target} {types[f.kind]}" for f in self.fields)


def _f(target: str, kind: str, source: str | None = None) -> Field:
    return Field(target, source or target, kind)


LOADS: dict[str, SourceLoad] = {
    "teams": SourceLoad(
        "teams", "teams_dict",
        (_f("team_id", "bigint"), _f("name", "string"), _f("wins", "bigint"), _f("losses", "bigint"),
         _f("rating", "double")),
        ("team_id",), ("team_id",),
    ),
    "pro_players": SourceLoad(
        "pro_players", "pro_players_dict",
        (_f("account_id", "bigint"), _f("name", "string"), _f("team_id", "bigint"),
         _f("nick", "string", "personaname"), _f("fh_unavailable", "boolean"),
         _f("full_history_time", "string")),
        ("account_id",), ("account_id",),
    ),
    "leagues": SourceLoad(
        "leagues", "leagues_dict",
        (_f("league_id", "bigint", "leagueid"), _f("name", "string"), _f("tier", "string")),
        ("league_id",), ("league_id",),
    ),
    "heroes": SourceLoad(
        "heroes", "heroes_dict",
        (_f("hero_id", "bigint", "id"), _f("primary_attr", "string"), _f("localized_name", "string")),
        ("hero_id",), ("hero_id",),
    ),
    "hero_stats": SourceLoad(
        "hero_stats", "heroes_dict",
        (_f("hero_id", "bigint", "id"), _f("pro_ban", "bigint"), _f("pro_win", "bigint"),
         _f("pro_pick", "bigint")),
        ("hero_id",), ("hero_id",),
    ),
    "pro_matches": SourceLoad(
        "pro_matches", "pro_matches_fact",
        (_f("match_id", "bigint"), _f("league_id", "bigint", "leagueid"), _f("start_time", "epoch"),
         _f("duration", "bigint"), _f("series_type", "bigint"), _f("radiant_win", "boolean"),
         _f("radiant_team_id", "bigint"), _f("dire_team_id", "bigint"), _f("radiant_score", "bigint"),
         _f("dire_score", "bigint")),
        ("match_id",), ("match_id",),
    ),
    "matches": SourceLoad(
        "matches", "matches_dim",
        (_f("match_id", "bigint"), _f("league_id", "bigint", "leagueid"), _f("patch", "bigint"),
         _f("region", "bigint"), _f("first_blood_time", "bigint"), _f("picks_bans", "json"),
         _f("radiant_xp_adv", "bigint_array"), _f("radiant_gold_adv", "bigint_array")),
        ("match_id",), ("match_id",),
    ),
    "pro_players_heroes": SourceLoad(
        "pro_players_heroes", "pro_players_heroes_dim",
        (_f("account_id", "bigint", "<id>"), _f("hero_id", "bigint"), _f("games", "bigint"),
         _f("wins", "bigint")),
        ("account_id", "hero_id"), ("account_id",),
    ),
    "heroes_matchups": SourceLoad(
        "heroes_matchups", "heroes_matchups_dim",
        (_f("parent_hero_id", "bigint", "<id>"), _f("hero_id", "bigint"), _f("games_played", "bigint"),
         _f("wins", "bigint")),
        ("parent_hero_id", "hero_id"), ("hero_id",),
    ),
}

# The eight warehouse tables and their keys.
WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "teams_dict": ("team_id",),
    "pro_players_dict": ("account_id",),
    "leagues_dict": ("league_id",),
    "heroes_dict": ("hero_id",),
    "pro_matches_fact": ("match_id",),
    "matches_dim": ("match_id",),
    "pro_players_heroes_dim": ("account_id", "hero_id"),
    "heroes_matchups_dim": ("parent_hero_id", "hero_id"),
}

# heroes_dict is fed by two sources; each owns its columns.
HEROES_DICT_FEEDS = ("heroes", "hero_stats")
HEROES_DICT_COLUMNS = ["hero_id", "primary_attr", "localized_name", "pro_ban", "pro_win", "pro_pick"]

# Package size and retention defaults of the load.
DEFAULT_PACKAGE_SIZE = 500
RETENTION_DAYS = 60

# The one declared field transformation: epoch seconds to wall-clock time.
EPOCH_TRANSFORMATION = "epoch_seconds_to_text"


class MappingError(ValueError):
    """The declarative field mapping would break a load."""


def specs_from_mappings(rows: list[dict]) -> dict[str, SourceLoad]:
    """Load specs whose source fields come from the declarative mapping rows.

    Each row is ``{table_name_source, source_field, target_field,
    table_name_dwh, transformation}``; repeated rows count once. The mapping
    decides which record field feeds each warehouse column, so a renamed API
    field only needs a new mapping row. Column types, column order and keys
    stay this library's, since the mapping declares names only. A mapped
    column the library cannot type, a column it expects but no row maps, an
    unknown transformation or a source feeding another table stops the load.
    Fields the library adds itself (the requested hero of a matchup) are kept.
    """
    by_source: dict[str, dict[str, dict]] = {}
    for row in rows:
        by_source.setdefault(row["table_name_source"], {})[row["target_field"]] = row
    out: dict[str, SourceLoad] = {}
    for source, mapped in by_source.items():
        base = LOADS.get(source)
        if base is None:
            raise MappingError(f"no warehouse load is defined for source {source!r}")
        tables = {r["table_name_dwh"] for r in mapped.values()}
        if tables != {base.table}:
            raise MappingError(f"source {source!r} maps into {sorted(tables)}, expected {base.table}")
        unknown = sorted(set(mapped) - set(base.columns))
        if unknown:
            raise MappingError(f"source {source!r} maps columns without a known type: {unknown}")
        fields = []
        for f in base.fields:
            row = mapped.get(f.target)
            if row is None:
                if f.target in base.declared_key or f.source != "<id>" or f.target not in base.key:
                    raise MappingError(f"source {source!r} has no mapping for column {f.target!r}")
                fields.append(f)
                continue
            kind = f.kind
            rule = row.get("transformation")
            if rule == EPOCH_TRANSFORMATION:
                kind = "epoch"
            elif rule is not None:
                raise MappingError(f"unknown transformation {rule!r} for {source}.{f.target}")
            elif kind == "epoch":
                kind = "bigint"
            fields.append(Field(f.target, row["source_field"], kind))
        out[source] = SourceLoad(source, base.table, tuple(fields), base.key, base.declared_key)
    return out
