"""Chat formatting for tool-use conversations, using only built-in Spark functions.

Each message has conv_id, turn, role and text. Assistant messages may have `tool_calls`, and tool messages reference
their call through `tool_call_id`. Input logs may be unordered or incomplete. The output has one ordered row per
*event*: a message, a call or a result. Linking and ordering use only keys; the text is joined once at the end.
A conversation is never collected into a single row or task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docgrid.llm.columns import let, names_of_true
from docgrid.llm.json_schema import parse_json, compile_schema_rules, find_violations
from docgrid.llm.prefix_sums import with_prefix_sums
from docgrid.operators.joins import broadcast_if_small
from docgrid.storage import stage

TOOL_CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
EVENTS_PER_PART = 1024

_EVENT_COLUMNS = ("place", "kind", "tool", "is_cyclic")


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Add a message key that sorts by turn, nulls last, and is equal only for duplicate rows."""

    def optional_column(name: str, data_type: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast(data_type)

    calls = coalesce(
        array_compact(optional_column("tool_calls", f"array<{TOOL_CALL_TYPE}>")),
        array(),
    ).alias("calls")
    tool_call_id = optional_column("tool_call_id", "string").alias("answers")
    normalized = messages.select("conv_id", "turn", "role", "text", calls, tool_call_id)
    digest = xxhash64("text", to_json(struct("role", "calls", "answers"))).alias(
        "digest"
    )
    return normalized.withColumn(
        "message", struct("conv_id", isnull("turn").alias("unnumbered"), "turn", digest)
    )


def _call_key(call_id: Column) -> Column:
    """Build the join key (conv_id, call ID). Null conv_ids match each other; a null call ID matches nothing."""
    return when(
        call_id.isNotNull(), struct(col("message.conv_id"), call_id.alias("id"))
    )


def _event_sort_key(level: Column, index: Column) -> Column:
    """Build a key that sorts events by message, then by level, with each level's calls before their results."""
    return struct(
        "message",
        level.alias("level"),
        lit(False).alias("is_result"),
        index.alias("index"),
    )


def topological_levels(calls: Column) -> Column:
    """Return the length of each call's longest dependency chain within its message.

    Iteration k assigns level k to the remaining calls whose dependencies all have a level (Kahn, 1962).
    Calls in or downstream of a cycle stay null.
    """

    def compute_levels(dependencies: Column) -> Column:
        def assign_level(levels: Column, level: Column) -> Column:
            def resolve_call_level(current: Column, call_deps: Column) -> Column:
                return coalesce(
                    current,
                    when(
                        forall(call_deps, lambda dep: levels[dep - 1].isNotNull()),
                        level,
                    ),
                )

            made_progress = (level == 0) | array_contains(levels, level - 1)
            return when(
                made_progress, zip_with(levels, dependencies, resolve_call_level)
            ).otherwise(levels)

        initial_levels = array_repeat(lit(None).cast("int"), size(calls))
        return aggregate(
            transform(calls, lambda _, level: level), initial_levels, assign_level
        )

    def find_dependency_positions(call: Column) -> Column:
        dep_ids = array_compact(coalesce(call["depends_on"], array()))
        return array_remove(
            transform(dep_ids, lambda dep_id: array_position(calls["id"], dep_id)), 0
        )

    return let(transform(calls, find_dependency_positions), compute_levels)


def _extract_events(messages: DataFrame) -> DataFrame:
    """Explode messages into one narrow row per event.

    `place` is the sort key of the event's original position; its index is the call index, or -1 for other events.
    `needs` lists a call's dependencies that are not in the same message.
    """
    is_result = col("role").eqNullSafe("tool") | col("answers").isNotNull()
    has_non_call_event = is_result | (size("calls") == 0) | (col("text") != "")
    index = col("index")
    call = get("calls", index)
    level = get("levels", index)
    return (
        messages.withColumn("levels", topological_levels(col("calls")))
        .withColumn(
            "index",
            explode(
                sequence(when(has_non_call_event, -1).otherwise(0), size("calls") - 1)
            ),
        )
        .select(
            when(index >= 0, "call")
            .when(is_result, "result")
            .otherwise("message")
            .alias("kind"),
            _call_key(when(index >= 0, call["id"]).otherwise(col("answers"))).alias(
                "key"
            ),
            call["name"].alias("tool"),
            array_except(call["depends_on"], col("calls.id")).alias("needs"),
            ((index >= 0) & level.isNull()).alias("is_cyclic"),
            _event_sort_key(
                when(index >= 0, coalesce(level, size("calls"))).otherwise(-1), index
            ).alias("place"),
        )
    )


def _build_call_links(events: DataFrame) -> DataFrame:
    """Return the first `call` and first `result` per call ID; `has_more` flags duplicates of either.

    Aggregating both sides first keeps the hash join one-to-one, however often an ID is reused.
    """

    def first_per_key(kind: str) -> DataFrame:
        keyed = events.filter(isnotnull("key") & (col("kind") == kind))
        return keyed.groupBy("key").agg(
            F.min(struct(*_EVENT_COLUMNS)).alias(kind),
            F.max("place").alias(f"last_{kind}"),
        )

    has_duplicates = (
        "call.place != last_call OR result.place != last_result AS has_more"
    )
    linked = first_per_key("call").join(
        first_per_key("result").hint("shuffle_hash"), "key", "full"
    )
    return linked.selectExpr("key", "call", "result", has_duplicates)


def _with_links(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct event with the first `call` and `result` for its call ID.

    A link row already contains those two events, so only events with a duplicated ID need a join.
    """
    events = events.select("key", *_EVENT_COLUMNS)
    first_events = links.select(
        "key", "call", "result", inline(array_compact(array("call", "result")))
    )
    duplicate_links = broadcast_if_small(links.filter("has_more").drop("has_more"))
    duplicates = events.join(duplicate_links, "key").filter(
        "NOT (place <=> call.place OR place <=> result.place)"
    )
    return first_events.unionByName(
        duplicates.unionByName(
            events.filter("key IS NULL"), allowMissingColumns=True
        ).distinct()
    )


def _unmet_dependencies(events: DataFrame, links: DataFrame) -> DataFrame:
    """Find calls with a dependency that is missing from the conversation or first appears in a later message."""
    dependencies = events.select(
        "place", "place.message", explode("needs").alias("needed")
    ).dropna(subset="needed")
    return (
        dependencies.withColumn("key", _call_key(col("needed")))
        .join(links.selectExpr("key", "call.place.message AS made_in"), "key", "left")
        .filter("made_in IS NULL OR made_in > message")
        .groupBy("place")
        .agg(
            expr("bool_or(made_in IS NULL) AS needs_unknown"),
            expr("count(made_in) > 0 AS needs_later"),
        )
    )


def _ordered_events(messages: DataFrame) -> DataFrame:
    """Return (message, index, kind, tool, problems, position), ordering each result after the calls of its level."""
    events = stage(_extract_events(messages))
    links = stage(_build_call_links(events))
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    sort_key = col("place")
    first_call_key = col("call.place")
    first_result_key = col("result.place")
    problems = names_of_true(
        missing_id=is_call & isnull("key"),
        duplicate_id=is_call & (sort_key != first_call_key),
        missing_result=is_call & first_result_key.isNull(),
        dependency_cycle=col("is_cyclic"),
        unknown_dependency=col("needs_unknown"),
        later_dependency=col("needs_later"),
        orphan_result=is_result & first_call_key.isNull(),
        duplicate_result=is_result & (sort_key != first_result_key),
    )
    after_call_key = when(
        is_result & (sort_key == first_result_key),
        first_call_key.withField("is_result", lit(True)),
    )
    keyed_events = (
        _with_links(events, links)
        .join(
            broadcast_if_small(stage(_unmet_dependencies(events, links))),
            "place",
            "left",
        )
        .select(
            *("place.message.conv_id", "place.message", "place.index", "kind"),
            when(is_call, col("tool")).otherwise(col("call.tool")).alias("tool"),
            problems.alias("problems"),
            coalesce(after_call_key, sort_key).alias("place"),
        )
    )
    return with_prefix_sums(keyed_events, ["conv_id"], ["place"], position=lit(1)).drop(
        "conv_id", "place"
    )


def _build_tool_catalog(tools: DataFrame) -> DataFrame:
    """Return (tool, is_declared, rules), one row per tool name. `rules` is null if the schema is invalid JSON."""
    declared = tools.groupBy(col("name").alias("tool")).agg(
        F.max("parameters").alias("parameters")
    )
    parsed = declared.withColumn(
        "schema", parse_json(coalesce("parameters", lit("{}")))
    )
    return stage(
        parsed.select(
            "tool",
            lit(True).alias("is_declared"),
            compile_schema_rules(col("schema")).alias("rules"),
        )
    )


def _canonical_json(**fields: Column) -> Column:
    """Serialize the non-null fields as compact JSON, sorting keys to match the key order inside variants."""
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return the validated events of all conversations.

    The output columns are (conv_id, position, turn, kind, call_id, tool, problems, json). `tools` has the columns
    name and parameters (a JSON schema); for duplicate names, the lexicographically greatest schema is used.
    Positions are zero-based. Messages are ordered by turn, nulls last, with ties broken arbitrarily but
    deterministically. Within a message, each call follows its dependencies and their results.

    Only exact duplicate rows are dropped. Validation errors are listed in `problems`: missing_id, duplicate_id,
    missing_result, orphan_result, duplicate_result, dependency_cycle, unknown_dependency, later_dependency,
    unknown_tool, invalid_schema, invalid_json and any schema violations. The first call and first result for an
    ID are linked; other results stay at their original turn. Null arguments default to `{}`. Rows with a null
    conv_id form one conversation, and a null role or text is omitted from the JSON. Other columns are ignored.
    """
    messages = _with_message_key(messages)
    is_call = col("kind") == "call"
    call = get("calls", col("index"))
    events = (
        messages.dropDuplicates(["message"])
        .join(_ordered_events(messages), "message")
        .join(broadcast_if_small(_build_tool_catalog(tools)), "tool", "left")
        .withColumn("call_id", when(is_call, call["id"]).otherwise(col("answers")))
        .withColumn(
            "arguments",
            when(is_call, parse_json(coalesce(call["arguments"], lit("{}")))),
        )
    )
    arguments = col("arguments")
    rules = col("rules")
    problems = concat(
        "problems",
        names_of_true(
            unknown_tool=is_call & isnull("is_declared"),
            invalid_schema=is_call & col("is_declared") & rules.isNull(),
            invalid_json=is_call & arguments.isNull(),
        ),
        when(
            arguments.isNotNull() & rules.isNotNull(), find_violations(arguments, rules)
        ).otherwise(array()),
    )
    dependencies = sort_array(array_distinct(array_compact(call["depends_on"])))
    event_json = _canonical_json(
        type=col("kind"),
        role=col("role"),
        content=when(~is_call, col("text")),
        call_id=col("call_id"),
        name=col("tool"),
        arguments=arguments,
        raw_arguments=when(arguments.isNull(), call["arguments"]),
        depends_on=when(size(dependencies) > 0, dependencies),
    )
    annotated = events.withColumns({"problems": problems, "json": event_json})
    return annotated.select(
        "conv_id", "position", "turn", "kind", "call_id", "tool", "problems", "json"
    )


def build_transcripts(
    events: DataFrame, events_per_part: int = EVENTS_PER_PART
) -> DataFrame:
    """Return (conv_id, part, n_problems, json) with events as JSON arrays, splitting long conversations into parts."""
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", floor(col("position") / events_per_part).alias("part")
    ).agg(
        F.sum(size("problems")).alias("n_problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )
