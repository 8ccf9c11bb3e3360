"""Parse chat logs with tool use into ordered, validated items of canonical JSON.

Assistant messages contain calls as ``<tool_call>{"id", "name", "arguments", "depends_on"}
</tool_call>``, and tool messages contain results as ``<tool_result>{"id", "content"}
</tool_result>``. Results may arrive in any order and any number of turns later.

A call can only depend on calls in the same or an earlier message. Sorting the calls within each
message and placing each result right after its call therefore sorts the whole conversation
topologically. A conversation never has to be collected into a single task: calls are matched to
results with a hash join on the call id.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.llm import arrays
from cupel.llm.json_values import canonical, parse_json_object, find_schema_violations
from cupel.operators.skew import join_large_lookup, with_running_totals
from cupel.storage import materialize

ToolSchemas = Mapping[str, Mapping[str, Any]]
ORDER = ["turn", "message", "step"]

_TAGS_BY_ROLE = {"assistant": "tool_call", "tool": "tool_result"}
_ITEMS_SCHEMA = """array<struct<
    kind: string, json: string, call_id: string, tool: string,
    needs: array<string>, problems: array<string>
>>"""


class Item(NamedTuple):
    """A message, call or result. ``needs`` lists its dependencies on calls in other messages."""

    kind: str
    json: str
    call_id: str | None = None
    tool: str | None = None
    needs: Sequence[str] = ()
    problems: Sequence[str] = ()


def _is_string_list(values: Any) -> bool:
    return isinstance(values, list) and all(isinstance(value, str) for value in values)


def _extract_tagged_objects(text: str, tag: str) -> tuple[list[dict], str]:
    """Return the well-formed JSON objects in ``tag`` blocks, and the text without those blocks."""
    objects = []

    def extract_object(match: re.Match) -> str:
        payload = parse_json_object(match[1]) or {}
        required_values = [
            payload.get("id"),
            payload.get("name") if tag == "tool_call" else "",
        ]
        if not (
            _is_string_list(required_values)
            and _is_string_list(payload.get("depends_on", []))
        ):
            return match[0]
        objects.append(payload)
        return ""

    return objects, re.sub(
        rf"<{tag}>((?:[^<]++|<(?!/?{tag}>))*+)</{tag}>", extract_object, text
    )


def topological_order(calls: Sequence[dict]) -> list[int]:
    """Return the indices of runnable calls in dependency order, breaking ties by input order."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependents, in_degrees = defaultdict(list), []
    for index, call in enumerate(calls):
        dependencies = {
            first_index_by_id[call_id]
            for call_id in call.get("depends_on", [])
            if call_id in first_index_by_id
        }
        in_degrees.append(len(dependencies))
        for dependency in dependencies:
            dependents[dependency].append(index)
    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    return order


def _build_call_items(calls: Sequence[dict], tools: ToolSchemas) -> Iterator[Item]:
    order = topological_order(calls)
    local_ids = {call["id"] for call in calls}
    blocked_indices = set(range(len(calls))) - set(order)
    for index in [*order, *sorted(blocked_indices)]:
        call = calls[index]
        arguments, dependencies = call.get("arguments", {}), sorted(
            set(call.get("depends_on", []))
        )
        if (
            isinstance(arguments, str)
            and (decoded := parse_json_object(arguments)) is not None
        ):
            arguments = decoded
        problems = ["dependency_cycle"] if index in blocked_indices else []
        if call["name"] in tools:
            violations = find_schema_violations(arguments, tools[call["name"]])
            problems += [f"invalid_argument {violation}" for violation in violations]
        else:
            problems.append("unknown_tool")
        fields = {"id": call["id"], "name": call["name"], "arguments": arguments}
        call_json = canonical(
            {"type": "tool_call", "depends_on": dependencies, **fields}
        )
        external_dependencies = [
            call_id for call_id in dependencies if call_id not in local_ids
        ]
        yield Item(
            "tool_call",
            call_json,
            call["id"],
            call["name"],
            external_dependencies,
            problems,
        )


def parse_message(role: str | None, text: str, tools: ToolSchemas) -> Iterator[Item]:
    """Yield a message's plain text, followed by its calls in dependency order or its results."""
    tag = _TAGS_BY_ROLE.get(role)
    objects, plain_text = _extract_tagged_objects(text, tag) if tag else ([], text)
    if plain_text.strip() or not objects:
        content = plain_text.strip() if objects else plain_text
        problems = [f"malformed_{tag}"] if tag and f"<{tag}>" in plain_text else []
        message_json = canonical({"type": "message", "role": role, "content": content})
        yield Item("message", message_json, problems=problems)
    if tag == "tool_call":
        yield from _build_call_items(objects, tools)
    else:
        for result in objects:
            fields = {
                "type": "tool_result",
                "id": result["id"],
                "content": result.get("content"),
            }
            yield Item("tool_result", canonical(fields), result["id"])


def _parse_conversations(conversations: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Deduplicate messages and parse them into items. Odd steps are reserved for linked results."""
    items_type = to_arrow_type(DataType.fromDDL(_ITEMS_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            messages = zip(
                batch["role"].to_pylist(), arrays.decode_strings(batch["text"])
            )
            items = pa.array(
                [list(parse_message(*message, tools)) for message in messages],
                items_type,
            )
            yield batch.select(["conv_id", "turn", "message"]).append_column(
                "items", items
            )

    return (
        conversations.select(
            *(col(name).cast("long") for name in ("conv_id", "turn")),
            "role",
            coalesce("text", lit("")).alias("text"),
        )
        .distinct()
        .withColumn("message", xxhash64("role", "text"))
        .mapInArrow(
            parse_batches,
            f"conv_id long, turn long, message long, items {_ITEMS_SCHEMA}",
        )
        .select("conv_id", "turn", "message", posexplode("items"))
        .select("conv_id", "turn", "message", (2 * col("pos")).alias("step"), "col.*")
    )


def _call_join_key(call_id: Column) -> Column:
    """Build a join key that is null for a null ``call_id`` but null-safe on ``conv_id``."""
    return when(call_id.isNotNull(), struct("conv_id", call_id.alias("call_id"))).alias(
        "link"
    )


def link_tool_calls(conversations: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Parse ``(conv_id, turn, role, text)`` rows into one row per message, call and result.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Each output row has
    ``conv_id``, the ``ORDER`` columns giving its position, ``kind``, ``call_id``, ``tool``,
    canonical ``json`` and a list of ``problems``. Invalid items are flagged, never dropped. If a
    call id is reused within a conversation, its first call and first result are linked and the
    rest are flagged.

    Input rows are deduplicated, and messages in the same turn are ordered by their hash,
    ``message``. A null text is treated as empty, a null role stays null, a null turn sorts first,
    and rows with a null ``conv_id`` form one conversation. Texts can be any length. Other columns
    are ignored. Empty input produces empty output.
    """
    items = materialize(_parse_conversations(conversations, tools)).withColumns(
        {"place": struct(*ORDER), "link": _call_join_key(col("call_id"))}
    )
    is_call = col("kind") == "tool_call"
    is_result = col("kind") == "tool_result"
    tool_items = items.where(is_call | is_result)
    first_occurrences = materialize(
        tool_items.groupBy("link").agg(
            F.min(when(is_call, struct("place", "tool"))).alias("call"),
            F.min(when(is_result, col("place"))).alias("result"),
        )
    ).hint("shuffle_hash")

    item_pos = col("place")
    call_pos = col("call.place")
    result_pos = col("result")
    item_key = struct("conv_id", "place").alias("item")
    dependencies = tool_items.select(
        "conv_id", "place", explode("needs").alias("needed")
    )
    dependencies = join_large_lookup(
        dependencies.select(item_key, "place", _call_join_key(col("needed"))),
        first_occurrences,
        ["link"],
    )
    unmet_dependencies = dependencies.where(
        call_pos.isNull() | (call_pos > item_pos)
    ).select("item", lit(True).alias("unmet"))

    problem_conditions = {
        "missing_dependency": col("unmet"),
        "duplicate_call": is_call & (item_pos != call_pos),
        "unanswered": is_call & result_pos.isNull(),
        "orphan_result": is_result & call_pos.isNull(),
        "duplicate_result": is_result & (item_pos != result_pos),
        "result_before_call": is_result & (col("turn") < call_pos["turn"]),
    }
    link_problems = array_compact(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    is_matched_result = is_result & (item_pos == result_pos) & call_pos.isNotNull()
    linked_items = (
        join_large_lookup(tool_items.select("*", item_key), first_occurrences, ["link"])
        .join(unmet_dependencies.distinct(), "item", "left")
        .withColumns(
            {
                "place": when(
                    is_matched_result, call_pos.withField("step", call_pos["step"] + 1)
                ).otherwise(item_pos),
                "tool": when(is_matched_result, col("call.tool")).otherwise(
                    col("tool")
                ),
                "problems": concat("problems", link_problems),
            }
        )
    )
    columns = "conv_id", "place.*", "kind", "call_id", "tool", "json", "problems"
    return (
        items.where("kind = 'message'")
        .select(*columns)
        .union(linked_items.select(*columns))
    )


def build_transcripts(items: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Return ``(conv_id, part, json, n_problems)``: conversation items as ordered JSON arrays.

    Each conversation is split at item boundaries into parts of about ``part_bytes``, so rows stay
    small regardless of conversation length. Part numbers increase in conversation order.
    """
    sized_items = items.withColumn("bytes", octet_length("json"))
    part = floor((col("running_bytes") - col("bytes")) / part_bytes).alias("part")
    ordered_json = sort_array(collect_list(struct("running_bytes", "json")))["json"]
    return (
        with_running_totals(sized_items, ["conv_id"], ORDER, ["bytes"])
        .groupBy("conv_id", part)
        .agg(
            concat(lit("["), array_join(ordered_json, ","), lit("]")).alias("json"),
            F.sum(size("problems")).alias("n_problems"),
        )
    )
