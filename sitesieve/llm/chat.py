"""Format conversations as training text, using a finite-state machine to validate role order and emit segments.

The state is the previous turn's role, so each turn depends only on its predecessor and a conversation is never
collected into a single row. Sorting is partitioned by ranges of turn numbers, which spreads a very large conversation
across many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The state before the first turn.
START_STATE = None
_TURNS_PER_CHUNK = 256
# Maximum number of segments a task buffers during round-trip verification.
_MAX_BUFFERED_SEGMENTS = 1024
# Each row holds either a single segment or the digest of a complete conversation.
_ROUND_TRIP_SCHEMA = (
    "conv_id long, segment long, text string, loss boolean, problem string, digest struct<n_turns:long, "
    "turns_sha256:string, loss_chars:long, loss_sha256:string, formatted_chars:long, problem:string>"
)


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the allowed role transitions and the loss mask.

    A turn is ``turn_start + role + role_end + text + turn_end + separator``. Within texts and roles, ``escape`` is
    doubled and inserted after the first character of each control string, so no control string remains and the
    escaping is reversible.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    reserved: Sequence[str] = ()
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (self.role_end, *self.text_controls)
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in controls
        ):
            raise ValueError(
                "control strings need two characters or more, none of them the one escape character"
            )
        for end in (self.role_end, self.turn_end):
            if any(end.endswith(end[:length]) for length in range(1, len(end))):
                raise ValueError(
                    f"{end!r} overlaps itself, so the end of a text could be mistaken for its start"
                )

    @property
    def text_controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in a turn's text."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def escaped(self, text: Column, controls: Sequence[str]) -> Column:
        """Escape every occurrence of the given control strings in ``text``."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        doubled = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        return F.regexp_replace(doubled, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: str) -> str:
        """Reverse ``escaped`` and return the original text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation. Chunks may be split at any position."""
        delimiters = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end + self.separator)
        )
        turn_pattern = re.compile("(.*?)".join(delimiters), re.DOTALL)
        buffer = ""
        for chunk in chunks:
            buffer, position = buffer + chunk, 0
            while buffer.find(self.turn_end, position) >= 0 and (
                turn := turn_pattern.match(buffer, position)
            ):
                yield self.unescaped(turn[1]), self.unescaped(turn[2])
                position = turn.end()
            buffer = buffer[position:]
        if buffer:
            raise ValueError(f"not a whole turn: {buffer[:80]!r}")


def _with_states(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position``, the preceding ``state`` and an ``is_last`` flag."""
    sort_keys = [F.isnull("turn"), "turn", "role", "text"]
    # A struct key makes the join null-safe and lets the join and the window share one shuffle of the texts.
    chunk_key = F.struct(
        "conv_id", F.expr(f"turn div {_TURNS_PER_CHUNK}").alias("number")
    )
    keyed = turns.withColumn("stretch", chunk_key)
    conv_window = Window.partitionBy("stretch.conv_id").orderBy(
        F.asc_nulls_last("stretch.number")
    )
    chunk_states = (
        keyed.groupBy("stretch")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct(*sort_keys[:3]))["role"].alias("exit_state"),
        )
        .select(
            "stretch",
            F.lag("exit_state").over(conv_window).alias("entry_state"),
            (F.sum("turns").over(conv_window) - F.col("turns")).alias("turns_before"),
            F.when(F.isnull(F.lead("turns").over(conv_window)), F.col("turns")).alias(
                "last_number"
            ),
        )
    )
    chunk_window = Window.partitionBy("stretch").orderBy(*sort_keys)
    row_number = F.row_number().over(chunk_window)
    return keyed.join(chunk_states, "stretch").select(
        *turns.columns,
        (F.col("turns_before") + row_number - 1).alias("position"),
        F.coalesce(F.lag("role").over(chunk_window), "entry_state").alias("state"),
        row_number.eqNullSafe(F.col("last_number")).alias("is_last"),
    )


def _turn_validation_error(template: ChatTemplate) -> Column:
    """Return the validation error for a turn, or null if the turn is valid."""
    state, role = F.col("state"), F.col("role")
    has_transition = F.lit(False)
    for source, targets in template.transitions.items():
        has_transition |= state.eqNullSafe(source) & role.isin(*targets)
    return (
        F.when(
            ~role.isin(*chain(*template.transitions.values())),
            F.format_string("unknown role '%s'", role),
        )
        .when(
            ~has_transition & state.isNull(), F.format_string("starts with '%s'", role)
        )
        .when(~has_transition, F.format_string("'%s' after '%s'", role, state))
        .when(
            F.col("is_last") & ~role.isin(*template.final_roles),
            F.format_string("ends with '%s'", role),
        )
    )


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as text segments.

    Returns ``conv_id``, ``segment`` (zero-based), ``role``, ``text``, ``loss``, ``problem`` and ``is_last``.
    Concatenating the texts in order gives the formatted conversation, and ``loss`` marks the segments to train on.
    ``problem`` holds the validation error for the segment's turn. Invalid turns are still formatted, and the state
    machine continues from their role.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Turns with duplicate numbers are all kept, ordered by role and text.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    is_loss_role = F.col("role").isin(*template.loss_roles)
    role = template.escaped(F.col("role"), (template.role_end, *template.text_controls))
    segments = [
        (
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        (template.escaped(F.col("text"), template.text_controls), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)),
        (F.lit(template.separator), F.lit(False)),
    ]
    segment_array = F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
    segment_index = F.expr(f"position * {len(segments)} + pos AS segment")
    is_last = F.expr(f"is_last AND pos = {len(segments) - 1} AS is_last")
    return (
        _with_states(filled)
        .withColumn("problem", _turn_validation_error(template))
        .select(
            "conv_id",
            "position",
            "role",
            "problem",
            "is_last",
            F.posexplode(segment_array),
        )
        .select("conv_id", segment_index, "role", "col.*", "problem", is_last)
    )


def _compute_digest(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "problem": None}

    def iter_texts() -> Iterator[str]:
        for segment in segments:
            loss_text = template.unescaped(segment["text"]) if segment["loss"] else ""
            loss_hash.update(loss_text.encode())
            stats["loss_chars"] += len(loss_text)
            stats["formatted_chars"] += len(segment["text"])
            stats["problem"] = stats["problem"] or segment["problem"]
            yield segment["text"]

    for role, text in template.parse(iter_texts()):
        turns_hash.update(f"{role}\n{text}\n".encode())
        stats["n_turns"] += 1
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_if_complete(run: Iterator[dict], template: ChatTemplate) -> Iterable[dict]:
    """Reduce a run to its digest if it is a complete, ordered conversation. Otherwise pass its segments through."""
    buffered = list(islice(run, _MAX_BUFFERED_SEGMENTS))
    if buffered[-1]["is_last"] and all(
        row["segment"] == index for index, row in enumerate(buffered)
    ):
        buffered = [
            {
                "conv_id": buffered[0]["conv_id"],
                "digest": _compute_digest(buffered, template),
            }
        ]
    return chain(buffered, run)


def _digest_after_shuffle(
    run: Iterator[dict], template: ChatTemplate
) -> Iterable[dict]:
    first = next(run)
    return [
        {
            "conv_id": first["conv_id"],
            "digest": first["digest"] or _compute_digest(chain([first], run), template),
        }
    ]


def _map_conversation_runs(
    df: DataFrame, step: Callable[[Iterator[dict]], Iterable[dict]]
) -> DataFrame:
    """Apply ``step`` to each run of consecutive rows with the same ``conv_id``."""
    schema = StructType.fromDDL(_ROUND_TRIP_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("conv_id"),
        )
        results = chain.from_iterable(step(run) for _, run in runs)
        while output_rows := list(islice(results, _MAX_BUFFERED_SEGMENTS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def verify_round_trip(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Verify formatted conversations by parsing them back into turns. Returns one row per ``conv_id``, with:

    - ``n_turns``, and ``turns_sha256`` over each parsed turn's role and text, each followed by a newline;
    - ``loss_chars`` and ``loss_sha256`` of all unescaped text under the loss mask;
    - ``formatted_chars``, and the first ``problem`` in turn order.

    Conversations that are contiguous within a partition, as most are after formatting, are digested map-side. Only
    the remaining texts are shuffled. Hashing is sequential, so each shuffled conversation streams through a single
    task, one turn at a time.
    """
    projected = segments.select(
        F.col("conv_id").cast("long"), "segment", "text", "loss", "problem", "is_last"
    )
    reduced = _map_conversation_runs(
        projected, partial(_digest_if_complete, template=template)
    )
    shuffled = reduced.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return _map_conversation_runs(
        shuffled, partial(_digest_after_shuffle, template=template)
    ).select("conv_id", "digest.*")
