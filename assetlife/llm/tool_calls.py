"""Format tool-use conversation logs as canonical JSON.

Logs record calls and results in completion order. This module joins each result to its call by ID,
sorts each message's calls in dependency order, and places their results after that message in the
same order. Every step operates on individual messages or IDs, so conversations can be of any
length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from assetlife.llm.json_values import canonical, check_schema, parse, iter_violations
from assetlife.llm.ranking import add_rank
from assetlife.llm.tables import Store, flat_map_rows, scratch_tables
from assetlife.operators.frames import require_columns
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

TOOL_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_BLOCK_TURNS = 1024

_PREPARED_SCHEMA = (
    "message struct<conv_id long, turn long, digest long>, role string, json string, "
    "problems array<string>, mentions array<struct<kind string, id string, place int>>"
)

# Validates a message's reference to a call ID against the first call and result with that ID.
_LINK_PROBLEM_SQL = """CASE
    WHEN kind = 'call' AND call <> struct(message, place) THEN 'duplicate_call'
    WHEN kind = 'call' AND result IS NULL THEN 'unanswered_call'
    WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
    WHEN kind = 'result' AND result <> message THEN 'duplicate_result'
    WHEN kind = 'need' AND (call IS NULL OR call.message > message) THEN 'unmet_dependency'
END"""


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link, order, validate and serialise the messages of all conversations.

    Invalid messages are kept, with their errors listed in ``problems``: ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments``, ``missing_id``, ``dependency_cycle``,
    ``unmet_dependency``, ``duplicate_call``, ``unanswered_call``, ``duplicate_result`` or
    ``orphan_result``. A result with no matching call stays at its original turn.

    Identical rows are deduplicated. Null turns sort first, and ties within a turn are broken by
    content hash. Rows with a null ``conv_id`` form one conversation. A null role or text is
    written as null. Other columns are ignored, and empty input returns no rows.

    Args:
        messages: ``conv_id``, ``turn``, ``role`` and ``text``; optionally ``tool_calls`` of type
            ``TOOL_CALLS_SCHEMA``, and ``tool_call_id`` on messages with role ``tool``.
        tool_schemas: The JSON Schema of each tool's arguments, keyed by tool name.

    Returns:
        ``conv_id``, zero-based ``position``, ``turn``, ``role``, ``n_calls``, ``n_answered``
        (calls with a result), ``problems`` and the message as ``json``.
    """
    require_columns(messages, ["conv_id", "turn", "role", "text"])
    tool_schemas = parse(canonical(dict(tool_schemas)))
    for schema in tool_schemas.values():
        check_schema(schema)
    column_types = {
        "role": "string",
        "text": "string",
        "tool_calls": TOOL_CALLS_SCHEMA,
        "tool_call_id": "string",
    }
    input_df = messages.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(
            (col(name) if name in messages.columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in column_types.items()
        ),
    )
    digest = xxhash64(to_json(struct(*column_types))).alias("digest")
    input_df = input_df.withColumn("text", make_valid_utf8("text"))
    input_df = input_df.select(
        struct("conv_id", "turn", digest).alias("message"), *column_types
    )

    with scratch_tables(messages.sparkSession) as store:
        prepared_df = store(
            flat_map_rows(
                input_df,
                lambda *row: [_prepare_message(*row, tool_schemas)],
                _PREPARED_SCHEMA,
            )
        )
        # Linking and ordering do not need the text, so drop it and join it back at the end.
        metadata_df = store(prepared_df.drop("json").distinct())
        linked_df = metadata_df.join(
            store(_resolve_call_links(metadata_df, store)), "message", "left"
        ).selectExpr(
            "message",
            "coalesce(answers, struct(message, -1 AS place)) AS anchor",
            "role",
            "size(filter(mentions, m -> m.kind = 'call')) AS n_calls",
            "int(coalesce(n_answered, 0)) AS n_answered",
            "sort_array(concat(problems, coalesce(link_problems, array()))) AS problems",
        )
        block = floor(col("anchor.message.turn") / _BLOCK_TURNS)
        ranked_df = add_rank(
            linked_df, col("message.conv_id"), block, "anchor", "message"
        )
        json_df = prepared_df.select("message", "json").dropDuplicates(["message"])
        output_cols = [
            "message.turn",
            "role",
            "n_calls",
            "n_answered",
            "problems",
            "json",
        ]
        joined_df = ranked_df.join(json_df, "message")
        return materialize(
            joined_df.selectExpr("message.conv_id", "rank AS position", *output_cols)
        )


def build_conversation_records(
    linked_df: DataFrame, max_messages: int = 1000
) -> DataFrame:
    """Aggregate linked messages into a JSON record per conversation, splitting long ones."""
    part = floor(col("position") / max_messages).alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "json", "problems")))
    parts_df = linked_df.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_answered").alias("n_answered"),
        sorted_messages.alias("messages"),
    )
    record = format_string(
        '{"conv_id":%s,"messages":[%s],"part":%s}',
        "conv_id",
        array_join("messages.json", ","),
        "part",
    )
    problems = flatten("messages.problems")
    return parts_df.withColumns(
        {"valid": size(problems) == 0, "problems": problems, "json": record}
    ).drop("messages")


def topological_sort(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, taking the ready node with the lowest index first.

    Nodes that are in a cycle or depend on one are omitted.
    """
    in_degree = [len(node_deps) for node_deps in dependencies]
    dependents = [[] for _ in dependencies]
    for node, node_deps in enumerate(dependencies):
        for dependency in node_deps:
            dependents[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _prepare_message(
    message_key: dict,
    role: str | None,
    text: str | None,
    calls: list[dict | None] | None,
    tool_call_id: str | None,
    tool_schemas: Mapping[str, Mapping],
) -> tuple:
    """Serialise and validate a single message, and collect the call IDs it references."""
    calls = [call for call in calls or () if call]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [sorted(set(call["depends_on"] or ()) - {None}) for call in calls]
    order = topological_sort(
        [{index_by_id[i] for i in ids if i in index_by_id} for ids in dependencies]
    )
    blocked = sorted(set(range(len(calls))) - set(order))

    body, references = {"role": role, "content": text}, []
    problems = [f"dependency_cycle {calls[index]['id']}" for index in blocked]
    for position, index in enumerate(order + blocked):
        call = calls[index] | {"depends_on": dependencies[index]}
        try:
            call["arguments"] = parse(call["arguments"] or "{}")
            problems += _validate_arguments(call, tool_schemas)
        except ValueError:
            problems.append(f"malformed_arguments {call['id']}")
        body.setdefault("tool_calls", []).append(call)
        references.append(("call", call["id"], position))
        references += [
            ("need", dep_id, position)
            for dep_id in dependencies[index]
            if dep_id not in index_by_id
        ]
    if role == "tool":
        body["tool_call_id"] = tool_call_id
        references.append(("result", tool_call_id, 0))
    problems += ["missing_id" for _, call_id, _ in references if call_id is None]
    return tuple(message_key.values()), role, canonical(body), problems, references


def _validate_arguments(
    call: dict, tool_schemas: Mapping[str, Mapping]
) -> Iterator[str]:
    if call["name"] not in tool_schemas:
        yield f"unknown_tool {call['id']}"
    for violation in iter_violations(
        call["arguments"], tool_schemas.get(call["name"], True)
    ):
        yield f"invalid_arguments {call['id']} {violation}"


def _resolve_call_links(prepared_df: DataFrame, store: Store) -> DataFrame:
    """Return the answered call, ``n_answered`` and link problems per message referencing an ID."""
    references_df = prepared_df.select("message", inline("mentions")).filter(
        "id IS NOT NULL"
    )
    references_df = references_df.withColumn("key", struct("message.conv_id", "id"))
    calls_df = references_df.filter("kind = 'call'").groupBy("key")
    calls_df = calls_df.agg(F.min(struct("message", "place")).alias("call"))
    results_df = (
        references_df.filter("kind = 'result'")
        .groupBy("key")
        .agg(F.min("message").alias("result"))
    )
    pairs_df = store(calls_df.join(results_df.hint("shuffle_hash"), "key", "left"))

    validated_df = skew_aware_join(references_df, pairs_df, "key", "left").withColumn(
        "problem", expr(_LINK_PROBLEM_SQL)
    )
    return validated_df.groupBy("message").agg(
        F.min(when(col("kind") == "result", col("call"))).alias("answers"),
        count_if(expr("kind = 'call' AND problem IS NULL")).alias("n_answered"),
        collect_list(concat("problem", lit(" "), "id")).alias("link_problems"),
    )
