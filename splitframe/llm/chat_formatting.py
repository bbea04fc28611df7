"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from splitframe.distributed.checkpoints import stored
from splitframe.functions.columns import require_columns
from splitframe.llm.chat_template import ChatTemplate, TemplateParseError, unescape
from splitframe.llm.corpus import clean_text, require_positive, select_texts

PART_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, is_whole boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 64


def _map_rows(df: DataFrame, func, ddl: str) -> DataFrame:
    """Stream each partition's rows, as dictionaries, through a generator."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            func(row for batch in batches for row in batch.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return df.mapInArrow(map_partition, ddl)


def _render_parts(
    turns: Iterable[dict], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[list[tuple[str, str]], str, bool]]:
    """Render turns in parts of about ``part_chars`` characters, yielding ``(source_turns, text, has_more)``."""
    source_turns, rendered, size = [], [], 0
    for turn in turns:
        if size >= part_chars:
            yield source_turns, "".join(rendered), True
            source_turns, rendered, size = [], [], 0
        source_turns.append((turn["role"], turn["text"]))
        rendered.append(template.render_turn(*source_turns[-1]))
        size += len(rendered[-1])
    yield source_turns, "".join(rendered), False


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    section_turns: int = 1024,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as one ``text`` per conversation.

    ``loss_spans`` holds the half-open code point ranges of the text in ``trained_role`` turns. Each output is
    parsed back and validated against its source turns. So that no task has to buffer or render all of a very
    long conversation, it is split at turn boundaries: one ``section`` per ``section_turns`` turn numbers, and a
    new ``part`` after ``part_chars`` characters. ``is_whole`` marks conversations that were not split.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are kept. Null
    roles and texts become empty strings. Rows with a null ``conv_id`` and any extra columns are dropped; empty
    input returns no rows.
    """
    require_columns(turns, ["turn", "role"])
    require_positive(section_turns=section_turns, part_chars=part_chars)
    section = coalesce(
        floor(col("turn") / section_turns).cast("bigint"), lit(_LAST_SECTION)
    )
    rows = select_texts(
        turns,
        "turn",
        clean_text("role").alias("role"),
        section.alias("section"),
        key="conv_id",
    )
    key_cols = ["conv_id", "section"]
    sections = (
        rows.select(key_cols)
        .distinct()
        .withColumn("is_alone", count("*").over(Window.partitionBy("conv_id")) == 1)
    )
    sorted_turns = (
        rows.repartition(*key_cols)
        .join(sections, key_cols)
        .sortWithinPartitions(*key_cols, "turn", "role", "text")
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section, is_only_section), section_rows in groupby(
            rows, itemgetter(*key_cols, "is_alone")
        ):
            for part, (source_turns, text, has_more) in enumerate(
                _render_parts(section_rows, template, part_chars)
            ):
                parsed = template.parse(text)
                if [turn[:2] for turn in parsed] != source_turns:
                    raise TemplateParseError(
                        f"Conversation {conv_id} does not survive the round trip."
                    )
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "is_whole": is_only_section and not part and not has_more,
                    "text": text,
                    "loss_spans": [
                        (turn.start, turn.end)
                        for turn in parsed
                        if turn.role == trained_role
                    ],
                }

    return _map_rows(sorted_turns.drop("turn"), render_partition, PART_SCHEMA)


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of counts and checksums per conversation, using only its formatted text and loss mask.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so the parts of a split
    conversation are streamed through one task; unsplit conversations are not shuffled.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for part in parts:
                turns = template.parse(part["text"])
                loss_text = "".join(
                    unescape(part["text"][span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                counts["n_turns"] += len(turns)
                counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(part["text"])
            yield counts | {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    def digest_if_whole(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            yield (
                {"digest": next(compute_digests([part]))}
                if part["is_whole"]
                else {"part": part}
            )

    # Checkpoint to avoid rendering twice. Only finished digests and parts that still need a shuffle are stored.
    checkpoint_schema = f"digest {StructType.fromDDL(DIGEST_SCHEMA).simpleString()}, part {StructType.fromDDL(PART_SCHEMA).simpleString()}"
    checkpointed = stored(_map_rows(formatted, digest_if_whole, checkpoint_schema))
    split_parts = (
        checkpointed.dropna(subset="part").select("part.*").repartition("conv_id")
    )
    split_digests = _map_rows(
        split_parts.sortWithinPartitions("conv_id", "section", "part"),
        compute_digests,
        DIGEST_SCHEMA,
    )
    return checkpointed.dropna(subset="digest").select("digest.*").union(split_digests)
