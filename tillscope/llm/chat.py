"""Formatting conversations with tool calls as canonical JSON, with built-in functions only.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, each with an
``id``, a ``name``, JSON ``arguments`` and the ids that it ``depends_on``. A message of the role
``tool`` is a result, and names its call in ``tool_call_id``. Tools have a ``name``, and a JSON
Schema as ``parameters``.

Calls and results are hash-joined by identifier. A message's calls are sorted topologically and run
in waves: those that wait for nothing, then their results, then the calls that needed them. Nothing
is dropped for being wrong; it carries its ``errors`` instead. No step gathers more of a
conversation than one part of bounded length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm import json_schema
from tillscope.llm.corpus import once
from tillscope.plans.joins import broadcast_if_small
from tillscope.plans.lineage import materialize
from tillscope.plans.ranking import with_row_number
from tillscope.plans.together import union_all

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_ROLE = "tool"
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
CALL_KEY = ["conversation", "call_id"]
# The wave of calls that wait for themselves, which come last.
CYCLIC_LEVEL = 2**31 - 1


def _tool_columns(conversations: DataFrame) -> dict[str, Column]:
    """The optional columns. Calls may be JSON text, and count as absent in any other type."""
    types = dict(conversations.dtypes)
    calls = F.lit(None).cast("string")
    if types.get("tool_calls") == "string":
        calls = F.col("tool_calls")
    elif types.get("tool_calls", "").startswith("array<struct"):
        calls = F.to_json("tool_calls")
    answers = F.col("tool_call_id") if "tool_call_id" in types else F.lit(None)
    return {
        "tool_calls": F.from_json(calls, TOOL_CALLS_TYPE),
        "tool_call_id": answers.cast("string"),
    }


def _prepare_messages(conversations: DataFrame) -> DataFrame:
    """The messages. Their ``place`` orders them by turn, nulls last, then content."""
    optional = _tool_columns(conversations)
    content = ["role", "text", *optional]
    turn = F.col("turn").cast("long")
    tie = F.xxhash64(F.to_json(F.struct(*content)))
    return (
        conversations.withColumns(optional)
        .select(F.struct("conv_id").alias("conversation"), turn, *content)
        .withColumn(
            "place", F.struct(turn.isNull().alias("last"), "turn", tie.alias("tie"))
        )
    )


def _topological_levels(calls: Column) -> Column:
    """For each call of a message, the step at which Kahn's algorithm frees it, or null if never."""

    def step(waves: Column, wave: Column) -> Column:
        def freed(waiting: Column) -> Column:
            def wave_of(call: Column, known: Column) -> Column:
                blocked = F.arrays_overlap(call["depends_on"], waiting).eqNullSafe(True)
                return F.coalesce(known, F.when(~blocked, wave))

            return F.zip_with(calls, waves, wave_of)

        waiting = F.filter(calls["id"], lambda _, index: waves[index].isNull())
        return F.when(F.exists(waves, F.isnull), once(waiting, freed)).otherwise(waves)

    undecided = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    return F.aggregate(F.sequence(F.lit(1), F.size(calls)), undecided, step)


def _event_sort_key(place: Column, wave: Column, kind: str, index: Column) -> Column:
    """Sorts a message before its waves, and each wave's calls before their results."""
    parts = {
        "place": place,
        "wave": wave,
        "kind": F.lit(kind),
        "index": index,
        "own": F.col("place"),
    }
    return F.struct(*[value.alias(name) for name, value in parts.items()])


def _build_events(
    rows: DataFrame, kind: str, order: Column, errors: Column, **fields: Column
) -> DataFrame:
    fields |= {
        "type": F.lit(kind),
        "errors": F.when(F.size("errors") > 0, F.col("errors")),
    }
    ordered = F.struct(*[fields[name].alias(name) for name in sorted(fields)])
    return rows.withColumn("errors", F.sort_array(F.array_compact(errors))).select(
        "conversation",
        order.alias("order"),
        F.to_json(ordered, {"ignoreNullFields": "true"}).alias("json"),
        F.size("errors").alias("n_errors"),
    )


def _call_events(
    calls: DataFrame, directory: DataFrame, schemas: DataFrame
) -> DataFrame:
    site, first = F.col("site"), F.col("first_call")
    problem = F.when(first.isNull(), "unknown").when(
        first["place"] > site["place"], "later"
    )
    unmet = materialize(
        calls.select("conversation", site, F.explode("depends_on").alias("call_id"))
        .join(directory, CALL_KEY, "left")
        .filter(problem.isNotNull())
        .groupBy("conversation", site)
        .agg(
            F.collect_set(F.concat(problem, F.lit(" dependency "), "call_id")).alias(
                "unmet"
            )
        )
    )
    linked = (
        calls.join(directory, CALL_KEY, "left")
        .join(unmet, ["conversation", "site"], "left")
        .join(schemas, "name", "left")
        .withColumn("value", json_schema.parse_canonical_json(F.col("arguments")))
    )
    value, schema = F.col("value"), F.col("schema")
    errors = F.concat(
        F.array(
            F.when(F.col("call_id").isNull(), "no id"),
            F.when(first != site, "repeated id"),
            F.when(F.col("first_result").isNull(), "no result"),
            F.when(site["wave"] == CYCLIC_LEVEL, "circular dependency"),
            F.when(schema.isNull(), "unknown tool"),
            F.when(value.isNull(), "malformed arguments"),
        ),
        F.coalesce("unmet", F.array()),
        F.when(value.isNull(), F.array()).otherwise(
            json_schema.find_violations(
                value, schema, json_schema.nesting_depth(schemas)
            )
        ),
    )
    return _build_events(
        linked,
        CALL,
        _event_sort_key(site["place"], site["wave"], CALL, site["index"]),
        errors,
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=value,
        raw_arguments=F.when(value.isNull(), F.col("arguments")),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
    )


def _result_events(results: DataFrame, directory: DataFrame) -> DataFrame:
    call, place = F.col("first_call"), F.col("place")
    errors = F.array(
        F.when(call.isNull(), "no call"),
        F.when(F.col("first_result") != place, "repeated result"),
    )
    order = _event_sort_key(
        F.coalesce(call["place"], place),
        F.zeroifnull(call["wave"]),
        RESULT,
        call["index"],
    )
    linked = results.join(directory, CALL_KEY, "left")
    return _build_events(
        linked,
        RESULT,
        order,
        errors,
        id=F.col("call_id"),
        name=call["name"],
        content=F.col("text"),
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """A row for each call, whose ``site`` says where it stands and in which wave it runs."""
    wave = F.coalesce("entry.wave", F.lit(CYCLIC_LEVEL)).alias("wave")
    return (
        messages.withColumn(
            "wave",
            F.when(F.size("tool_calls") > 0, _topological_levels(F.col("tool_calls"))),
        )
        .select(
            "*",
            F.posexplode(F.arrays_zip("tool_calls", "wave")).alias("index", "entry"),
        )
        .select("conversation", "place", wave, "index", "entry.tool_calls.*")
        .select(
            "conversation",
            "place",
            F.struct("place", "wave", "index", "name").alias("site"),
            F.col("id").alias("call_id"),
            "name",
            "arguments",
            F.sort_array(F.array_distinct(F.array_compact("depends_on"))).alias(
                "depends_on"
            ),
        )
    )


def _tool_schemas(tools: DataFrame) -> DataFrame:
    schema = json_schema.parse_canonical_json(F.max("parameters"))
    return materialize(tools.groupBy("name").agg(schema.alias("schema")))


def _all_events(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """All events in no order. Repeated rows give equal events. Only calls and results are moved."""
    is_result = F.col("role").eqNullSafe(TOOL_ROLE)
    calls = materialize(_explode_calls(messages))
    results = messages.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    directory = materialize(
        calls.select(*CALL_KEY, "site")
        .unionByName(results.select(*CALL_KEY, "place"), allowMissingColumns=True)
        .groupBy(CALL_KEY)
        .agg(F.min("site").alias("first_call"), F.min("place").alias("first_result"))
    ).hint("shuffle_hash")
    spoken = _build_events(
        messages.filter(~is_result),
        MESSAGE,
        _event_sort_key(F.col("place"), F.lit(0), MESSAGE, F.lit(0)),
        F.array(
            F.when(F.col("role").isNull(), "no role"),
            F.when(F.col("turn").isNull(), "no turn"),
        ),
        role=F.col("role"),
        content=F.col("text"),
    )
    return union_all(
        [
            spoken,
            _call_events(calls, directory, schemas),
            _result_events(results, directory),
        ]
    )


def _in_order(events: DataFrame) -> DataFrame:
    return with_row_number(events.distinct(), "conversation", ["order"], "position")


def _find_oversized_conversations(messages: DataFrame, events: int) -> DataFrame:
    """The conversations that would have more than so many events if repeated rows counted."""
    return (
        messages.groupBy("conversation")
        .agg(F.sum(1 + F.zeroifnull(F.array_size("tool_calls"))).alias("events"))
        .filter(F.col("events") > events)
        .select("conversation")
    )


def linked_events(conversations: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message, call and result, with its ``position``, ``type``, ``json`` and ``n_errors``.

    Positions count from 0. Repeated rows count once, null fields are left out of the JSON, and rows
    without a ``conv_id`` form one conversation. A result follows the first call with its id,
    wherever it was logged; without a call it stays in place. Of tools with one name, that with the
    greatest schema text counts, and a tool whose schema is not JSON is unknown.
    """
    placed = _in_order(
        _all_events(_prepare_messages(conversations), _tool_schemas(tools))
    )
    kind = F.col("order.kind").alias("type")
    return placed.select("conversation.conv_id", "position", kind, "json", "n_errors")


def format_conversations(
    conversations: DataFrame, tools: DataFrame, part_events: int = 256
) -> DataFrame:
    """The ``linked_events`` as JSON arrays, one for each ``conv_id`` and ``part``, with counts.

    A conversation of more than ``part_events`` events goes on in further parts, so a row's size is
    bounded and nothing is cut off. Only such conversations need a sort across tasks to find each
    event's part; the messages of all others are shuffled once.
    """
    if part_events < 1:
        raise ValueError("a part must hold at least one event")
    messages = _prepare_messages(conversations)
    schemas = _tool_schemas(tools)
    long = broadcast_if_small(
        materialize(_find_oversized_conversations(messages, part_events))
    )
    whole = _all_events(messages.join(long, "conversation", "left_anti"), schemas)
    cut = _in_order(
        _all_events(messages.join(long, "conversation", "left_semi"), schemas)
    )
    part = F.floor(F.zeroifnull("position") / part_events).alias("part")
    errors = F.aggregate(
        "events.n_errors", F.lit(0).cast("long"), lambda total, n: total + n
    )
    calls = F.filter("events.order.kind", lambda kind: kind == CALL)
    return (
        whole.unionByName(cut, allowMissingColumns=True)
        .groupBy("conversation.conv_id", part)
        .agg(
            F.sort_array(F.collect_set(F.struct("order", "json", "n_errors"))).alias(
                "events"
            )
        )
        .select(
            "conv_id",
            "part",
            F.size("events").cast("long").alias("n_events"),
            F.size(calls).cast("long").alias("n_calls"),
            errors.alias("n_errors"),
            F.concat(F.lit("["), F.array_join("events.json", ","), F.lit("]")).alias(
                "json"
            ),
        )
    )
