"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Window functions order the turns and detect faults. Each conversation is then split into chunks of
a few turns, and each chunk is parsed with the grammar in ``repair_grammar``. Most conversations fit
in one chunk and finish after a single shuffle. For the rest, chunks are parsed in groups, level by
level, and the best choice is propagated back down, so chart size is independent of their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.llm import repair_grammar as grammar
from crowdside.llm.corpus import Stage, with_batch_columns, map_rows, text_or_empty
from crowdside.operators.timeline import SlicedTimeline, Timeline, apply_over_timelines
from crowdside.sources.scratch import checkpoint

FAULT_TYPES = ("blank", "duplicate", "truncated", "illegal")

_PARSED_SCHEMA = (
    "cell map<string, struct<cost: long, audit: string, roles: string>>, "
    "symbol string, choice string"
)


class RepairResult(NamedTuple):
    """A per-conversation report of faults and edits, together with the repaired turns.

    ``report`` has one row per ``conv_id`` with counts of the turn numbers missing between the
    minimum and maximum (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns, and of
    ``illegal`` transitions between adjacent turns, plus the ``cost`` and ``audit`` of the repair.

    ``turns`` has ``conv_id``, a ``position`` sort key, ``role``, ``text``, the initial of the
    ``edit`` that produced the turn, and the original ``turn`` number, which is null if inserted.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, chart_width: int = 12, stage: Stage = checkpoint
) -> RepairResult:
    """Repair ``turns`` (conv_id, turn, role, text) with a minimum-cost sequence of edits.

    Each turn gets the first fault that applies: blank (only ASCII whitespace), duplicate (same role
    and text as an earlier turn) or truncated (does not end in ``.``, ``!`` or ``?``). The edits are
    Keep, Rerole, Delete (required for blank and duplicate turns) and Insert (adds an empty turn).
    The audit lists their initials in order; cost ties go to the lexicographically smallest audit.
    Roles are identified by their initials. There is no limit on text or conversation length.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A duplicate row
    counts as an additional turn. A null text or role is treated as empty. Rows with a null
    ``conv_id`` are dropped, as are all other columns. Empty input produces two empty DataFrames.

    ``chart_width`` does not affect results. ``stage`` materialises the chunks both outputs read.
    """
    if chart_width < 2:
        raise ValueError("chart_width must be at least 2")
    normalised_df = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.make_valid_utf8(text_or_empty("role")).alias("role"),
        text_or_empty().alias("text"),
    )

    def count_copies(df: DataFrame, key_cols: list[str]) -> DataFrame:
        return df.groupBy(*key_cols).agg(F.count("*").alias("copies"))

    def build_chunks(distinct_df: DataFrame, timeline: Timeline) -> DataFrame:
        return _chunk_turns(_with_faults(distinct_df, timeline), chart_width)

    chunks = apply_over_timelines(
        normalised_df, ["conv_id"], ["turn", "role", "text"], build_chunks, count_copies
    )
    parsed_df = stage(_parse_chunks(chunks, grammar.turn_cell, chart_width))
    resolved_df = _propagate_choices(parsed_df, chart_width, stage).withColumns(
        _chosen_repair_columns()
    )
    return RepairResult(
        _build_report(resolved_df), _build_repaired_turns(resolved_df, chart_width)
    )


def hash_transcripts(repaired_df: DataFrame) -> DataFrame:
    """Return the ``sha256`` per ``conv_id`` of its newline-joined ``role:text`` turns.

    The hash must be computed sequentially, so each conversation is streamed through a single task.
    """
    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    lines = repaired_df.select("conv_id", line, "position").repartition("conv_id")

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, text, _ in conv_rows:
                digest.update(b"\n" + text)
            yield conv_id, digest.hexdigest()

    schema_ddl = f"conv_id {dict(repaired_df.dtypes)['conv_id']}, sha256 string"
    return map_rows(
        lines.sortWithinPartitions("conv_id", "position"), hash_partition, schema_ddl
    )


def _with_faults(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each distinct turn's 0-based index ``place``, previous turn ``before`` and ``fault``."""
    df = df.withColumn("initial", F.substring("role", 1, 1))
    df = timeline.previous(df, "before", F.struct("turn", "initial"))
    df = timeline.running_sum(df, place=F.lit(1)).withColumn(
        "place", F.col("place") - 1
    )
    dedup_keys = ("conv_id", "role", "text")
    if isinstance(timeline, SlicedTimeline):
        # In a conversation this long, one repeated message could skew a window partition.
        first_seen_df = df.groupBy(*dedup_keys).agg(
            F.min("place").alias("place"), F.lit(True).alias("is_new")
        )
        df = df.join(first_seen_df.drop("role", "text"), ["conv_id", "place"], "left")
    else:
        first_index = F.min("place").over(Window.partitionBy(*dedup_keys))
        df = df.withColumn("is_new", F.col("place") == first_index)
    last_char = F.substring(F.btrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        F.when(last_char == "", "blank")
        .when(~F.col("is_new").eqNullSafe(True), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return df.withColumn("fault", fault.otherwise(""))


def _chunk_turns(df: DataFrame, width: int) -> DataFrame:
    """Chunk every ``width`` distinct turns and count their faults. Extra copies need no parsing."""
    fault = F.col("fault")
    copies = F.col("copies")
    turn = F.col("turn")
    is_illegal = ~F.concat("before.initial", "initial").isin(*grammar.VALID_TRANSITIONS)
    duplicate_count = F.when(fault == "duplicate", copies).otherwise(copies - 1)
    fault_counts = {
        "blank": F.when(fault == "blank", copies).otherwise(0),
        "duplicate": F.when(fault == "blank", 0).otherwise(duplicate_count),
        "truncated": (fault == "truncated").cast("int"),
        "illegal": F.when(is_illegal, copies).otherwise(copies - 1),
    }
    return _group_into_chunks(
        df.withColumn("symbol", F.concat_ws(":", "fault", "initial")),
        width,
        _collect_ordered("turn", "role", "text", "copies").alias("turns"),
        *(F.sum(count).alias(name) for name, count in fault_counts.items()),
        F.min(turn).alias("least_turn"),
        F.max(turn).alias("greatest_turn"),
        F.count_if(turn != F.col("before.turn")).alias("steps"),
    )


def _group_into_chunks(df: DataFrame, width: int, *agg_exprs: Column) -> DataFrame:
    """Group every ``width`` consecutive rows into a chunk, whose index becomes ``place``."""
    chunk_index = F.call_function("div", F.col("place"), F.lit(width)).alias("part")
    symbols = _collect_ordered("symbol")["symbol"].alias("symbols")
    chunks = df.groupBy("conv_id", chunk_index).agg(symbols, *agg_exprs)
    return chunks.withColumnRenamed("part", "place")


def _collect_ordered(*columns: str | Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", *columns)))


def _parse_chunks(
    chunks: DataFrame, terminal_cell: Callable[[str], grammar.Cell], width: int
) -> DataFrame:
    """Add each chunk's chart ``cell`` and, if it covers a whole conversation, its ``choice``.

    Other chunks get the ``symbol`` that represents them on the next level.
    """

    def parse_batch(batch: pa.Array) -> Iterator[tuple]:
        chart, results = {}, []
        for chunk in batch.to_pylist():
            # Only whole conversations are short and similar enough to benefit from a shared chart.
            is_whole = chunk["is_whole"]
            cell = grammar.parse(
                tuple(chunk["symbols"]), terminal_cell, chart if is_whole else {}
            )
            symbol = None if is_whole else grammar.encode_chunk_symbol(cell)
            results.append(
                (cell, symbol, grammar.best_ending(cell) if is_whole else None)
            )
        return map(list, zip(*results))

    is_whole = (F.col("place") == 0) & (F.size("symbols") < width)
    parsed_df = with_batch_columns(
        chunks,
        F.struct("symbols", is_whole.alias("is_whole")),
        parse_batch,
        _PARSED_SCHEMA,
    )
    return parsed_df.drop("symbols")


def _propagate_choices(chunks: DataFrame, width: int, stage: Stage) -> DataFrame:
    """Fill in null ``choice`` values by recursively resolving the parent level."""
    is_unresolved = F.col("choice").isNull()
    unresolved_df = chunks.where(is_unresolved).drop("choice")
    if unresolved_df.isEmpty():
        return chunks
    parent_chunks = stage(
        _parse_chunks(
            _group_into_chunks(unresolved_df, width), grammar.part_cell, width
        )
    )
    exploded_choices = F.posexplode(
        F.split(F.trim(_chosen_repair_columns()["roles"]), " ")
    ).alias("member", "choice")
    child_choices = (
        _propagate_choices(parent_chunks, width, stage)
        .select("conv_id", "place", exploded_choices)
        .select(
            "conv_id",
            (F.col("place") * width + F.col("member")).alias("place"),
            "choice",
        )
    )
    return chunks.where(~is_unresolved).unionByName(
        unresolved_df.join(child_choices, ["conv_id", "place"])
    )


def _chosen_repair_columns() -> dict[str, Column]:
    """Look up the ``cell`` entry for the phrase in ``choice`` and append trailing insertions."""
    entry = F.col("cell")[F.substring("choice", 1, 2)]
    appended_roles = F.substr("choice", F.lit(3))
    return {
        "cost": entry["cost"] + grammar.EDIT_COSTS["I"] * F.length(appended_roles),
        "audit": F.concat(
            entry["audit"], F.repeat(F.lit("I"), F.length(appended_roles))
        ),
        "roles": F.concat(entry["roles"], appended_roles),
    }


def _build_report(chunks: DataFrame) -> DataFrame:
    def append_copy_deletes(edits: Column, copies: Column) -> Column:
        return F.concat(
            edits, F.repeat(F.lit("D"), F.coalesce(copies - 1, F.lit(0)).cast("int"))
        )

    edits_by_turn = F.regexp_extract_all("audit", F.lit("(I*[^I]|I+)"))
    edits = F.array_join(
        F.zip_with(edits_by_turn, "turns.copies", append_copy_deletes), ""
    )
    deleted_copies = F.length("edits") - F.length("audit")
    gap_count = F.try_subtract(
        F.max("greatest_turn") - F.sum("steps"), F.min("least_turn")
    )
    return (
        chunks.withColumn("edits", edits)
        .groupBy("conv_id")
        .agg(
            F.when(F.min("least_turn").isNull(), 0).otherwise(gap_count).alias("gaps"),
            *(F.sum(name).alias(name) for name in FAULT_TYPES),
            F.sum(F.col("cost") + grammar.EDIT_COSTS["D"] * deleted_copies).alias(
                "cost"
            ),
            F.array_join(_collect_ordered("edits")["edits"], "").alias("audit"),
        )
    )


def _build_repaired_turns(chunks: DataFrame, width: int) -> DataFrame:
    def count_prior_edits(exclude: str) -> Column:
        return F.length(F.replace(F.left("audit", "step"), F.lit(exclude)))

    edit = F.col("edit")
    source_turn = F.when(edit != "I", F.get("turns", count_prior_edits(exclude="I")))
    role_initial = F.substr("roles", count_prior_edits(exclude="D") + 1, F.lit(1))
    new_role = literal_map(grammar.ROLES, "string")[role_initial]
    role = F.when(edit == "K", source_turn["role"]).otherwise(new_role)
    # A repair inserts at most one turn before each turn of a chunk and two after the last one.
    position = F.col("place") * (2 * width + 2) + F.col("step")
    return (
        chunks.select("*", F.posexplode(F.split("audit", "")).alias("step", "edit"))
        .where(edit != "D")
        .select(
            "conv_id",
            position.alias("position"),
            role.alias("role"),
            F.coalesce(source_turn["text"], F.lit("")).alias("text"),
            "edit",
            source_turn["turn"].alias("turn"),
        )
    )
