"""Declared schemas of every stored table and every JSON payload.

Nothing is inferred: history tables, silver and gold tables and the JSON
documents are all read with the schemas below, so unknown fields are ignored
and a missing field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_L = T.LongType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _named() -> T.StructType:
    return _struct(("name", _S))


# ---------------------------------------------------------------- history tables

API_RESPONSES = _struct(("response_id", _L), ("request_url", _S), ("resource", _S),
                        ("status_code", T.IntegerType()), ("body", _S), ("fetched_at", _TS))
ROSTER = _struct(("id", _L), ("name", _S), ("url", _S), ("fetched_at", _TS))
DETAILS = _struct(("creature_id", _L), ("height", _L), ("weight", _L), ("base_experience", _L),
                  ("raw_json", _S), ("fetched_at", _TS))
TYPES = _struct(("creature_id", _L), ("type_name", _S), ("slot", _L), ("fetched_at", _TS))
STATS = _struct(("creature_id", _L), ("stat_name", _S), ("base_stat", _L), ("effort", _L),
                ("fetched_at", _TS))
ABILITIES = _struct(("creature_id", _L), ("ability_name", _S), ("is_hidden", T.BooleanType()),
                    ("slot", _L), ("fetched_at", _TS))
MOVES = _struct(("creature_id", _L), ("move_name", _S), ("learn_method", _S),
                ("level_learned_at", _L), ("fetched_at", _TS))
SPECIES = _struct(("creature_id", _L), ("species_name", _S), ("evolution_chain_url", _S),
                  ("color", _S), ("shape", _S), ("habitat", _S), ("generation", _S),
                  ("fetched_at", _TS))
EDGES = _struct(("chain_id", _L), ("from_creature", _L), ("to_creature", _L), ("min_level", _L),
                ("trigger", _S), ("fetched_at", _TS))
RELATIONS = _struct(("source", _S), ("target", _S), ("damage_multiplier", T.DoubleType()),
                    ("fetched_at", _TS))

# History table name -> schema.  These are the bronze layer.
HISTORY = {
    "api_responses": API_RESPONSES,
    "creature_roster": ROSTER,
    "creature_details": DETAILS,
    "creature_types": TYPES,
    "creature_stats": STATS,
    "creature_abilities": ABILITIES,
    "creature_moves": MOVES,
    "creature_species": SPECIES,
    "evolution_edges": EDGES,
    "type_relations": RELATIONS,
}

# History tables split into one folder per UTC day of fetched_at.
DATE_PARTITIONED = {"creature_details", "creature_types", "creature_stats", "creature_abilities",
                    "creature_moves", "creature_species", "evolution_edges"}

# ---------------------------------------------------------------- gold tables

EFFECTIVENESS = _struct(("creature_id", _L), ("attacker", _S),
                        ("final_damage_multiplier", T.DoubleType()))
PROFILE = _struct(("creature_id", _L), ("species_name", _S), ("generation", _S), ("color", _S),
                  ("shape", _S), ("habitat", _S), ("height", _L), ("weight", _L),
                  ("base_experience", _L), ("primary_type", _S), ("secondary_type", _S),
                  ("bst", _L))
HIERARCHY = _struct(("chain_id", _L), ("creature_id", _L), ("species_name", _S), ("stage", _L))
STATS_PIVOT = _struct(("creature_id", _L), ("species_name", _S), ("hp", _L), ("attack", _L),
                      ("defense", _L), ("special_attack", _L), ("special_defense", _L),
                      ("speed", _L), ("bst", _L))

# ---------------------------------------------------------------- JSON payloads

# Reading any struct from a JSON value gives NULL unless the value is an
# object; this one-field struct is used only for that test.
OBJECT_PROBE = _struct(("id", _L))

LISTING_PAGE = _struct(("count", _L), ("next", _S),
                       ("results", T.ArrayType(_struct(("name", _S), ("url", _S)))))

CREATURE_DOC = _struct(
    ("id", _L), ("height", _L), ("weight", _L), ("base_experience", _L),
    ("types", T.ArrayType(_struct(("slot", _L), ("type", _named())))),
    ("stats", T.ArrayType(_struct(("base_stat", _L), ("effort", _L), ("stat", _named())))),
    ("abilities", T.ArrayType(_struct(("is_hidden", T.BooleanType()), ("slot", _L),
                                      ("ability", _named())))),
    ("moves", T.ArrayType(_struct(
        ("move", _named()),
        ("version_group_details", T.ArrayType(_struct(
            ("level_learned_at", _L), ("move_learn_method", _named()))))))),
)

SPECIES_DOC = _struct(("id", _L), ("name", _S), ("evolution_chain", _struct(("url", _S))),
                      ("color", _named()), ("shape", _named()), ("habitat", _named()),
                      ("generation", _named()))

# A chain document keeps its tree as a variant; the tree is walked one level
# at a time, reading species.name, evolution_details[0] and evolves_to[].
CHAIN_DOC_VARIANT = _struct(("id", _L), ("chain", T.VariantType()))

_NAMED_LIST = T.ArrayType(_named())
TYPE_DOC = _struct(("name", _S), ("damage_relations", _struct(
    ("double_damage_to", _NAMED_LIST), ("half_damage_to", _NAMED_LIST),
    ("no_damage_to", _NAMED_LIST))))
