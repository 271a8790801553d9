"""Chat formatting with loss flags, driven by a declarative template.

A template names the states of a conversation, which role may speak in which
state, the markers around a turn and the roles whose text is trained on. One
walk over a conversation in turn order checks the order of the turns and emits
text segments, each with a loss flag. Control strings inside texts are escaped,
so the formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which order they may have, and which texts carry loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    start: str = "begin"
    complete: frozenset[str] = frozenset({"answered"})
    steps: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("begin", "system"): "instructed",
        ("begin", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })

    def next_state(self, state: str, role: str) -> str:
        """State after ``role`` speaks; ``broken`` once a turn is out of order."""
        return self.steps.get((state, role), "broken")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Text pieces of one turn with their loss flags."""
        name = escape(role).replace("\n", "\\n")
        return [(self.opening + name + self.after_role, False), (escape(text), role in self.trained), (self.closing, False)]


def escape(text: str) -> str:
    """Make a text free of control strings: none of the markers' ``<|`` remains."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per text segment: conv_id, place, kind, segment, loss and state.

    Turns are ordered by number, then role and text; a null comes first. A null
    role or text counts as empty. Turns without a conv_id belong to no
    conversation and are left out. ``kind`` is open, text or close. ``state`` is
    the state after the turn, ``broken`` from the first turn out of order;
    those turns are formatted all the same. Equal repeated rows are turns of
    their own.

    Each conversation is a sorted run of rows in one partition and is read as a
    stream, so memory doesn't grow with its length. Rows leave in that order.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, place = object(), template.start, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv != current:
                    current, state, place = conv, template.start, 0
                state = template.next_state(state, role)
                for kind, (segment, loss) in zip(("open", "text", "close"), template.segments(role, text)):
                    rows.append((conv, place, kind, segment, loss, state))
                    place += 1
            yield pd.DataFrame(rows, columns=["conv_id", "place", "kind", "segment", "loss", "state"])

    ordered = (
        turns.where("conv_id is not null").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    )
    return ordered.mapInPandas(run, "conv_id long, place long, kind string, segment string, loss boolean, state string")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Summary of each formatted conversation, recovered from its segments alone.

    Takes the rows as ``format_turns`` emits them. Returns conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of the unescaped text under the loss flag), formatted_chars,
    and whether the turns were in a complete, valid order.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid_order"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = None

        def summary() -> tuple:
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, last in template.complete

        for batch in batches:
            done = []
            for at, place, kind, segment, trained, state in batch.itertuples(index=False, name=None):
                if place == 0:
                    if conv is not None:
                        done.append(summary())
                    conv, n, chars, loss_chars, turns, loss = at, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                chars, last = chars + len(segment), state
                if kind == "open":
                    n += 1
                    turns.update((unescape(segment[len(template.opening) : -len(template.after_role)]) + "\n").encode())
                elif kind == "text":
                    text = unescape(segment)
                    turns.update((text + "\n").encode())
                    if trained:
                        loss_chars += len(text)
                        loss.update(text.encode())
            yield pd.DataFrame(done, columns=columns)
        if conv is not None:
            yield pd.DataFrame([summary()], columns=columns)

    return segments.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, valid_order boolean")
