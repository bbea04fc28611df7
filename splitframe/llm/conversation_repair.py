"""Repair conversation structure with minimum-cost edits and report the faults found.

Spark sorts the turns, detects faults and applies the edits, so the edit search receives only role initials and
faults. A long conversation is never buffered in a single task. It is sorted across all tasks and split into
*sections*, and each section is searched for every pair of grammar states. A tree reduction over these small
transition tables determines which edit script each section contributes to the globally optimal script.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    right,
    rpad,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from splitframe.distributed.checkpoints import materialize, stored
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.running import running_sum, with_running_aggregates
from splitframe.distributed.skew import lookup_join
from splitframe.errors import InputError
from splitframe.functions.columns import with_columns_evaluated_once, require_columns
from splitframe.llm import edit_search
from splitframe.llm.corpus import (
    clean_text,
    never_broadcast,
    require_positive,
    select_texts,
)
from splitframe.llm.edit_search import (
    COMPLETE,
    DELETE,
    EMPTY,
    FAULTS,
    INSERT,
    EditCosts,
    EditSearch,
    Turn,
)

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
# Valid pairs of consecutive roles, by initial.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Limits recursion depth, since the search recurses once per edit.
_MAX_SECTION_TURNS = 256
_SPAN_SECTIONS = 256
_TRANSITIONS_TYPE = "array<array<bigint>>"
_EDIT_SCRIPT_TYPE = (
    "struct<cost: bigint, audit: string, sources: array<int>, roles: array<string>>"
)


def _validate_turn(turn: Column, is_duplicate: Column) -> Column:
    """Add a ``fault`` field to a (turn, role, text) struct: the first fault detected, or an empty string."""
    last_char = right(btrim(turn["text"], lit(_WHITE_SPACE)), lit(1))
    checks = (last_char == "", is_duplicate, ~last_char.isin(*_SENTENCE_ENDS))
    return turn.withField(
        "fault",
        coalesce(
            *(when(check, fault) for check, fault in zip(checks, FAULTS)), lit("")
        ),
    )


def _role_initial(turn: Column) -> Column:
    return rpad(turn["role"], 1, " ")


def _section_signature() -> Column:
    """Encode each turn in a section as its role initial followed by its fault."""
    return transform("turns", lambda turn: concat(_role_initial(turn), turn["fault"]))


def _parse_signature(outline: Iterable[str]) -> list[Turn]:
    return [Turn(entry[0], entry[1:]) for entry in outline]


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into a single section."""

    def with_fault(turn: Column, index: Column) -> Column:
        previous_turns = F.slice("turns", 1, index)
        return _validate_turn(
            turn,
            exists(
                previous_turns,
                lambda prev: (prev.role == turn.role) & (prev.text == turn.text),
            ),
        )

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    return (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            lit(0).cast("bigint").alias("section"),
            lit(True).alias("is_whole"),
            transform("turns", with_fault).alias("turns"),
            lit(None).cast("struct<turn: bigint, role: string>").alias("before"),
            lit(EMPTY).alias("entry"),
            lit(COMPLETE).alias("goal"),
        )
    )


def _split_long_conversations(rows: DataFrame, section_turns: int) -> DataFrame:
    """Split long conversations into sections, salting by input partition ID to spread identical rows across tasks."""
    salted = rows.withColumn("origin", spark_partition_id())
    ranked = with_rank(
        salted,
        ["conv_id"],
        ["turn", "role", "text", "origin"],
        "place",
        group_size="n_turns",
    )
    first_occurrences = ranked.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    first_flags = never_broadcast(
        first_occurrences.select("conv_id", "place", lit(True).alias("is_novel"))
    )
    turn = _validate_turn(struct("turn", "role", "text"), isnull("is_novel")).alias(
        "examined"
    )
    section = expr(f"(place - 1) div {section_turns:d}").alias("section")
    return (
        ranked.join(first_flags, ["conv_id", "place"], "left")
        .groupBy("conv_id", section)
        .agg(
            sort_array(collect_list(struct("place", turn)))["examined"].alias("turns"),
            bool_or(col("place") == col("n_turns")).alias("is_last"),
        )
    )


def _find_boundary_states(runs: DataFrame, max_sections: int) -> DataFrame:
    """Find each section's ``entry`` and ``goal`` states on the optimal path, given its transitions (``ways``).

    Sections are recursively merged into spans until one remains per conversation. Its boundary states are known,
    and each level propagates its states to the level below, so no group ever holds more than one span.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_TYPE))

    @arrow_udf(_TRANSITIONS_TYPE)
    def compose_transitions_udf(spans: pa.Array) -> pa.Array:
        return pa.array(
            [edit_search.compose_transitions(span.as_py()) for span in spans],
            arrow_type,
        )

    @arrow_udf(_TRANSITIONS_TYPE)
    def find_best_path_udf(
        spans: pa.Array, entry_states: pa.Array, goal_states: pa.Array
    ) -> pa.Array:
        inputs = (
            (value.as_py() for value in row)
            for row in zip(spans, entry_states, goal_states)
        )
        return pa.array(
            [edit_search.find_best_path(*row) for row in inputs], arrow_type
        )

    span = expr(f"section div {_SPAN_SECTIONS:d}").alias("span")
    spans = runs.groupBy("conv_id", span).agg(
        sort_array(collect_list(struct("section", "ways"))).alias("runs")
    )
    if max_sections <= _SPAN_SECTIONS:
        spans = spans.withColumns({"entry": lit(EMPTY), "goal": lit(COMPLETE)})
    else:
        spans = stored(spans)
        merged_spans = spans.select(
            "conv_id",
            col("span").alias("section"),
            compose_transitions_udf("runs.ways").alias("ways"),
        )
        span_states = _find_boundary_states(
            merged_spans, math.ceil(max_sections / _SPAN_SECTIONS)
        ).withColumnRenamed("section", "span")
        spans = spans.join(never_broadcast(span_states), ["conv_id", "span"])
    paths = with_columns_evaluated_once(
        spans, chain=find_best_path_udf("runs.ways", "entry", "goal")
    )
    return paths.select(
        "conv_id", "span", posexplode("chain").alias("offset", "ends")
    ).select(
        "conv_id",
        (col("span") * _SPAN_SECTIONS + col("offset")).alias("section"),
        *(
            col("ends")[index].cast("int").alias(name)
            for index, name in enumerate(("entry", "goal"))
        ),
    )


def _with_boundary_states(
    sections: DataFrame, costs: EditCosts, max_sections: int
) -> DataFrame:
    """Add each section's preceding turn (``before``) and its ``entry`` and ``goal`` states in the optimal script."""
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_TYPE))

    @arrow_udf(_TRANSITIONS_TYPE)
    def find_transitions_udf(signatures: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        inputs = zip(
            map(_parse_signature, signatures.to_pylist()), is_last_flags.to_pylist()
        )
        return pa.array(
            [
                edit_search.find_transitions(turns, costs, is_last)
                for turns, is_last in inputs
            ],
            arrow_type,
        )

    join_keys = ["conv_id", "section"]
    boundary_states = _find_boundary_states(
        sections.select(
            *join_keys,
            find_transitions_udf(_section_signature(), "is_last").alias("ways"),
        ),
        max_sections,
    )
    last_turn = element_at("turns", -1).dropFields("text", "fault").alias("before")
    previous_turns = sections.select(
        "conv_id", (col("section") + 1).alias("section"), last_turn
    )
    joined = sections.join(never_broadcast(boundary_states), join_keys).join(
        never_broadcast(previous_turns), join_keys, "left"
    )
    return joined.drop("is_last").withColumn("is_whole", lit(False))


def _with_edit_scripts(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Add a ``script`` with each repaired turn's source index (-1 if inserted) and new role (null if unchanged)."""
    arrow_type = to_arrow_type(DataType.fromDDL(_EDIT_SCRIPT_TYPE))

    def find_script(
        outline: tuple[str, ...], entry_state: int, goal_state: int
    ) -> tuple:
        script = EditSearch(_parse_signature(outline), costs, goal_state).cheapest(
            entry_state
        )
        non_deletes = [edit for edit in script if edit.letter != DELETE]
        source_indices = [
            -1 if edit.letter == INSERT else edit.place - 1 for edit in non_deletes
        ]
        return (
            sum(edit.cost for edit in script),
            edit_search.format_edit_script(script),
            source_indices,
            [edit.role for edit in non_deletes],
        )

    @arrow_udf(_EDIT_SCRIPT_TYPE)
    def find_script_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache the search, since most conversations share their signature with many others.
        find_script_cached = lru_cache(2**14)(find_script)
        for signatures, entry_states, goal_states in batches:
            scripts = map(
                find_script_cached,
                map(tuple, signatures.to_pylist()),
                entry_states.to_pylist(),
                goal_states.to_pylist(),
            )
            yield pa.array(list(scripts), arrow_type)

    return with_columns_evaluated_once(
        with_columns_evaluated_once(sections, outline=_section_signature()),
        script=find_script_udf("outline", "entry", "goal"),
    )


def _repair_sections(sections: DataFrame, costs: EditCosts) -> DataFrame:
    def compare_to_previous(turn: Column, index: Column) -> Column:
        previous = when(index == 0, col("before")).otherwise(
            get("turns", index - 1).dropFields("text", "fault")
        )
        is_illegal = ~concat(_role_initial(previous), _role_initial(turn)).isin(
            *_VALID_ROLE_TRANSITIONS
        )
        return struct(
            greatest(turn.turn - previous.turn - 1, lit(0)).alias("gap"),
            is_illegal.alias("is_illegal"),
        )

    def apply_edit(source_index: Column, new_role: Column) -> Column:
        turn = get("turns", source_index)
        fields = {
            "turn": turn.turn,
            "role": coalesce(new_role, turn.role),
            "text": coalesce(turn.text, lit("")),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def count_occurrences(array_col: str, target: object) -> Column:
        return size(F.filter(array_col, lambda value: value == target)).cast("bigint")

    with_scripts = _with_edit_scripts(sections, costs).withColumn(
        "steps", transform("turns", compare_to_previous)
    )
    return with_scripts.select(
        "conv_id",
        "section",
        "is_whole",
        aggregate(
            "steps.gap", lit(0).cast("bigint"), lambda total, gap: total + gap
        ).alias("gaps"),
        *(count_occurrences("turns.fault", fault).alias(fault) for fault in FAULTS),
        count_occurrences("steps.is_illegal", True).alias("illegal"),
        "script.cost",
        "script.audit",
        zip_with("script.sources", "script.roles", apply_edit).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_turns: int = 32
) -> DataFrame:
    """Repair rows of (``conv_id``, ``turn``, ``role``, ``text``) into well-formed conversations at minimum cost.

    Roles are identified by their initial. Only a turn's first fault is recorded: ``blank`` if it is only whitespace,
    ``duplicate`` if the same role and text appeared earlier, ``truncated`` if it lacks terminal punctuation. Blank
    and duplicate turns are deleted. Other turns may be kept, relabelled with the expected role, or deleted, and empty
    turns may be inserted. Ties between equal-cost scripts are broken by the ASCII order of their edit codes.

    Each conversation produces one row marked ``is_whole``, or one row per ``section`` of ``section_turns`` turns;
    the section size never affects the edits. A row contains the repaired ``turns`` with their original numbers, the
    edit ``cost`` and edit codes (``audit``), and counts of faults, skipped turn numbers (``gaps``) and invalid role
    transitions (``illegal``).

    Turns are ordered by number, nulls first, with ties broken by role and text. Repeated rows count as duplicates.
    Null roles and texts become empty strings. Rows with a null ``conv_id`` and any extra columns are dropped; empty
    input returns no rows.
    """
    require_columns(turns, ["turn", "role"])
    require_positive(section_turns=section_turns, **vars(costs))
    if section_turns > _MAX_SECTION_TURNS:
        raise InputError(
            f"section_turns may be at most {_MAX_SECTION_TURNS}, not {section_turns}."
        )
    rows = select_texts(
        turns,
        col("turn").cast("bigint").alias("turn"),
        clean_text("role").alias("role"),
        key="conv_id",
    )
    turn_counts = materialize(
        rows.groupBy("conv_id").count().where(col("count") > section_turns)
    )
    long_conv_ids, (max_turns,) = (
        turn_counts.select("conv_id"),
        turn_counts.agg(F.max("count")).first(),
    )
    if max_turns is None:
        return _repair_sections(_group_short_conversations(rows), costs)
    short_conversations = _group_short_conversations(
        lookup_join(rows, long_conv_ids, ["conv_id"], "left_anti")
    )
    split_sections = stored(
        _split_long_conversations(
            lookup_join(rows, long_conv_ids, ["conv_id"], "left_semi"), section_turns
        )
    )
    sections_with_states = _with_boundary_states(
        split_sections, costs, math.ceil(max_turns / section_turns)
    )
    return _repair_sections(short_conversations, costs).union(
        _repair_sections(sections_with_states, costs)
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired conversations into rows of (``conv_id``, ``turn``, ``role``, ``text``), renumbered from 0."""
    split_sections = stored(repaired.where("not is_whole"))
    num_turns = size("turns")
    running_totals = with_running_aggregates(
        split_sections, ["conv_id"], "section", {"first": running_sum(num_turns)}
    )
    with_offsets = running_totals.withColumn("first", col("first") - num_turns)
    sections = (
        repaired.where("is_whole").withColumn("first", lit(0)).unionByName(with_offsets)
    )
    exploded = sections.select(
        "conv_id", "first", posexplode("turns").alias("offset", "said")
    )
    return exploded.select(
        "conv_id",
        (col("first") + col("offset")).alias("turn"),
        "said.role",
        "said.text",
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Report each conversation's ``COUNT_COLUMNS``, ``audit`` and the ``repaired_sha256`` of its ``role:text`` lines.

    Hashing is sequential, so the sections of a long conversation are streamed through one task; unsplit
    conversations are not shuffled.
    """

    def aggregate_sections(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_sections in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for section in conv_sections:
                counts = {name: total + section[name] for name, total in counts.items()}
                audits.append(section["audit"])
                if section["lines"]:
                    digest.update(separator + section["lines"])
                    separator = b"\n"
            report_row = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report_row])

    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    sections = repaired.withColumn("lines", lines.cast("binary")).drop("turns")
    checksum = sha2("lines", 256).alias("repaired_sha256")
    unsplit_report = sections.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", checksum
    )
    split_sections = (
        sections.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
    )
    return unsplit_report.union(
        split_sections.mapInArrow(
            aggregate_sections, unsplit_report.schema.toNullable()
        )
    )
