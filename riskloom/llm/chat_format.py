"""Convert chat logs with tool use into canonical JSON training records.

Calls and results are hash-joined on conversation and call id, so they match regardless of their position in the log.
Within each record, calls are sorted topologically and their arguments validated before serialisation to canonical
JSON. Long conversations are split into records of bounded size, so no conversation has to fit in a single task.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm import tool_json
from riskloom.operators.joins import skew_aware_join
from riskloom.runtime import distribute_package

RECORD_TURNS = 512
ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)

_RECORD_KEY = ["conv_id", "first_turn", "piece"]
_RECORDS_PER_BATCH = 256
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*_RECORD_KEY, "n_messages", "n_calls", "n_linked"], pa.int64()
        ),
        "problems": pa.list_(pa.string()),
        "valid": pa.bool_(),
        "json": pa.string(),
    }
)

type Tools = Mapping[str, tool_json.Schema]


def format_chats(
    turns_df: DataFrame, tools: Tools, record_turns: int = RECORD_TURNS
) -> DataFrame:
    """Build one record per conversation and range of ``record_turns`` turn numbers.

    ``turns_df`` requires integer ``conv_id`` and ``turn`` columns, plus ``role`` and ``text``. Optional columns are
    ``tool_calls``, of type ``TOOL_CALLS``, and ``tool_call_id``, which marks a row as a tool result. Other columns are
    ignored, texts are never truncated, and empty input returns no rows. ``tools`` maps each tool name to the JSON
    schema of its arguments.

    The output is keyed by ``conv_id``, ``first_turn`` and ``piece``. In ``json``, independent calls share a message,
    followed by their results and then by the calls that depend on them. ``problems`` lists validation errors, and a
    record with none is ``valid``. Validation errors never drop a message: each call id links its first call to its
    first result, and other results keep their original position.

    Identical rows are deduplicated and rows with a null ``conv_id`` are dropped. A null text is treated as empty, a
    null turn as -1 and a null role as unknown. Messages with the same turn are ordered by role, then content. If such
    ties push a record over ``record_turns`` messages, it is split into numbered pieces of about that size.
    """
    for schema in tools.values():
        tool_json.check_schema_supported(schema)
    distribute_package(turns_df.sparkSession)
    messages_df = _assign_record_keys(_prepare_messages(turns_df), record_turns)
    message_struct = struct(
        "turn", "digest", "role", "text", "tool_calls", "tool_call_id"
    )
    records_df = messages_df.groupBy(*_RECORD_KEY).agg(
        collect_set(message_struct).alias("messages")
    )
    linked_df = records_df.join(
        _link_tool_calls(messages_df).hint("shuffle_hash"), _RECORD_KEY, "left"
    )
    return linked_df.mapInArrow(
        partial(_format_records, tools), from_arrow_schema(_RESULT_SCHEMA)
    )


def _prepare_messages(df: DataFrame) -> DataFrame:
    optional = {"tool_calls": TOOL_CALLS, "tool_call_id": "string"}
    messages_df = df.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "coalesce(bigint(turn), -1) AS turn",
        "role",
        "coalesce(text, '') AS text",
        *(
            f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in optional.items()
        ),
    )
    return messages_df.selectExpr(
        "*",
        "xxhash64(text, to_json(struct(turn, role, tool_calls, tool_call_id))) AS digest",
    )


def _assign_record_keys(messages_df: DataFrame, record_turns: int) -> DataFrame:
    """Add the record key to each message. The running count is partitioned by turn range, so its window is bounded."""
    messages_df = messages_df.withColumn(
        "first_turn", expr(f"turn div {record_turns} * {record_turns}")
    )
    sizes_df = messages_df.groupBy("conv_id", "first_turn", "turn").agg(
        count_distinct("digest").alias("size")
    )
    offset_expr = "sum(size) OVER (PARTITION BY conv_id, first_turn ORDER BY turn) - size AS before"
    overflow_df = sizes_df.selectExpr("conv_id", "turn", "size", offset_expr).where(
        f"before + size > {record_turns}"
    )
    piece_expr = f"coalesce((before + IF(size > {record_turns}, pmod(digest, size), 0)) div {record_turns}, 0)"
    return skew_aware_join(messages_df, overflow_df, ["conv_id", "turn"]).withColumn(
        "piece", expr(piece_expr)
    )


def _link_tool_calls(df: DataFrame) -> DataFrame:
    """Collect, per record, the first call and first result for each call id that the record references."""
    join_keys = ["conv_id", "id"]
    calls_df = df.select("*", explode("tool_calls.id").alias("id")).groupBy(*join_keys)
    calls_df = calls_df.agg(
        F.min(struct("turn", "digest", "first_turn", "piece")).alias("call")
    )
    results_df = (
        df.withColumnRenamed("tool_call_id", "id")
        .where("id IS NOT NULL")
        .groupBy(*join_keys)
    )
    results_df = results_df.agg(F.min(struct("turn", "digest", "text")).alias("result"))
    pairs_df = calls_df.join(results_df.hint("shuffle_hash"), join_keys, "left")

    ids_expr = "array(array(tool_call_id), tool_calls.id, flatten(array_compact(tool_calls.depends_on)))"
    refs_df = (
        df.selectExpr(
            *_RECORD_KEY, f"explode(flatten(array_compact({ids_expr}))) AS id"
        )
        .dropna()
        .distinct()
    )
    link_expr = """struct(id, call.turn AS call_turn, call.digest AS call_digest, result.digest AS result_digest,
        IF(call.first_turn = first_turn AND call.piece = piece, result.text, NULL) AS result_text)"""
    return (
        refs_df.join(pairs_df, join_keys)
        .groupBy(*_RECORD_KEY)
        .agg(collect_list(expr(link_expr)).alias("links"))
    )


def _format_records(
    tools: Tools, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            rows = batch[start : start + _RECORDS_PER_BATCH].to_pylist()
            records = [
                row | _RecordBuilder(tools, row["links"] or []).write(row["messages"])
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(records, _RESULT_SCHEMA)


class _RecordBuilder:
    """Accumulates the formatted messages and validation errors of one record."""

    def __init__(self, tools: Tools, links: Sequence[dict]) -> None:
        self.tools = tools
        self.links = {link["id"]: link for link in links}
        self.written: list[dict] = []
        self.problems: set[str] = set()
        self.n_calls = self.n_linked = 0

    def write(self, messages: Sequence[dict]) -> dict[str, Any]:
        """Format the messages and return the record's output columns."""
        for message in sorted(messages, key=_place):
            self._add(message)
        return {
            "n_messages": len(self.written),
            "n_calls": self.n_calls,
            "n_linked": self.n_linked,
            "problems": sorted(self.problems),
            "valid": not self.problems,
            "json": tool_json.to_canonical_json({"messages": self.written}),
        }

    def _add(self, message: dict) -> None:
        entry = {"role": message["role"], "content": message["text"]}
        call_id = message["tool_call_id"]
        if message["role"] not in ROLES:
            self.problems.add("unknown_role")
        if call_id is not None:
            if (
                call_id not in self.links
                or self.links[call_id]["result_digest"] != message["digest"]
            ):
                self.problems.add(
                    f"{'duplicate' if call_id in self.links else 'orphan'}_result:{call_id}"
                )
                self.written.append(entry | {"tool_call_id": call_id})
            entry["content"] = ""
        if message["tool_calls"]:
            self._add_calls(message, entry)
        elif call_id is None:
            self.written.append(entry)

    def _add_calls(self, message: dict, entry: dict) -> None:
        calls = [call or {} for call in message["tool_calls"]]
        index_by_id = {}
        for index, call in enumerate(calls):
            call_id = call.get("id")
            if (
                call_id is not None
                and call_id not in index_by_id
                and self.links[call_id]["call_digest"] == message["digest"]
            ):
                index_by_id[call_id] = index
            else:
                self.problems.add(
                    "missing_id" if call_id is None else f"duplicate_id:{call_id}"
                )
        for level in self._waves(calls, index_by_id, message["turn"]):
            self.written.append(
                entry | {"tool_calls": [self._checked(calls[index]) for index in level]}
            )
            entry["content"] = ""
            for index in level:
                if index_by_id.get(call_id := calls[index].get("id")) == index:
                    self._add_result(self.links[call_id])
        self.n_calls += len(calls)

    def _add_result(self, link: dict) -> None:
        if link["result_digest"] is None:
            self.problems.add(f"missing_result:{link['id']}")
        else:
            self.written.append(
                {
                    "role": "tool",
                    "tool_call_id": link["id"],
                    "content": link["result_text"],
                }
            )
            self.n_linked += 1

    def _waves(
        self, calls: Sequence[dict], index_by_id: Mapping[str, int], turn: int
    ) -> Iterator[list[int]]:
        """Yield call indices grouped by topological level. Calls blocked by a dependency cycle come last."""
        graph = TopologicalSorter()
        pending = set(range(len(calls)))
        for index, call in enumerate(calls):
            dependencies = call.get("depends_on") or []
            graph.add(
                index,
                *(
                    index_by_id[dep_id]
                    for dep_id in dependencies
                    if dep_id in index_by_id
                ),
            )
            for dep_id in (
                dep_id for dep_id in dependencies if dep_id not in index_by_id
            ):
                if dep_id not in self.links or self.links[dep_id]["call_turn"] >= turn:
                    self.problems.add(f"unmet_dependency:{call['id']}")
        with suppress(CycleError):
            graph.prepare()
        while ready := graph.get_ready():
            yield sorted(ready)
            graph.done(*ready)
            pending -= set(ready)
        if pending:
            self.problems.add("dependency_cycle")
            yield sorted(pending)

    def _checked(self, call: dict) -> dict:
        """Validate a call and return it with parsed arguments. Malformed JSON arguments are kept as raw text."""
        call_id = call.get("id")
        tool_name = call.get("name")
        arguments = call.get("arguments")
        if tool_name not in self.tools:
            self.problems.add(f"unknown_tool:{call_id}")
        try:
            arguments = tool_json.parse(arguments or "{}")
        except ValueError:
            self.problems.add(f"malformed_arguments:{call_id}")
        else:
            violations = tool_json.iter_violations(
                arguments, self.tools.get(tool_name, True)
            )
            self.problems.update(
                f"invalid_arguments:{call_id}:{violation}" for violation in violations
            )
        return {"id": call_id, "name": tool_name, "arguments": arguments}


def _place(message: dict) -> tuple:
    role_rank = ROLES.index(message["role"]) if message["role"] in ROLES else len(ROLES)
    return message["turn"], role_rank, message["text"], message["digest"]
