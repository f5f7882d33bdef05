"""Format conversations for training with any template, and find which characters to learn from.

A template is a black box that renders a list of turns. Rendering one turn more each time and
comparing the outputs shows where each turn lies, and whether the template changes earlier turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.batches import map_rows

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"

# Stands for a turn's text to find its place; a template has no such character of its own.
PROBE = "\ue000"


def escape(text: str) -> str:
    r"""Make control strings in a text harmless: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    return "".join(f"{START}{_escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in an output of ``marked_turns``."""
    turns = re.findall(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", formatted, re.DOTALL)
    return [(_unescape_role(role), unescape(text)) for role, text in turns]


def render(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and the place of each turn's text in it.

    The places are None when some prefix's output isn't the beginning of the next one: the template
    rewrites history, and a mask over the last output would not show what the model had seen.
    """
    before, places = template([]), []
    for k, (role, _) in enumerate(turns):
        output = template(turns[: k + 1])
        probe = template([*turns[:k], (role, PROBE)])
        at = probe.find(PROBE, len(before))
        if not output.startswith(before) or not probe.startswith(before) or at < 0:
            return template(turns), None
        places.append((at, len(output) - (len(probe) - at - 1)))
        before = output
    return before, places


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render every conversation: ``conv_id, n_turns, formatted, loss_spans, rewrites_history``.

    ``loss_spans`` holds start and end (exclusive) of each assistant text, in code points of
    ``formatted``; it is null when the template rewrites history. Turns are in order of ``turn``, nulls
    first, ties by role and text; repeated rows are turns of their own. Null texts and roles count as
    empty, and rows without a ``conv_id`` form one conversation. Other columns are ignored. One
    conversation is rendered by one task, as it is one row of the result.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))

    def make():
        def apply(ids, conversations):
            out: dict[str, list] = {name: [] for name in ("n_turns", "formatted", "loss_spans", "rewrites_history")}
            for conversation in conversations:
                own = [(t["role"] or "", t["text"] or "") for t in conversation]
                formatted, places = render(own, template)
                spans = places and [
                    {"start": a, "end": b} for (role, _), (a, b) in zip(own, places) if role == "assistant"
                ]
                for name, value in zip(out, (len(own), formatted, spans, places is None)):
                    out[name].append(value)
            return {"conv_id": ids, **out}

        return apply

    schema = (
        "conv_id long, n_turns long, formatted string, loss_spans array<struct<start: int, end: int>>, "
        "rewrites_history boolean"
    )
    return map_rows(grouped, make, schema)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read marked turns back from the output and digest them, to compare with the source.

    ``turns_sha256`` digests role, line end, text and line end of each turn; ``loss_chars`` and
    ``loss_sha256`` describe the text under the loss mask, unescaped and joined without anything between.
    """

    def make():
        def digest(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        def apply(ids, texts, spans):
            turns = [read_turns(text) for text in texts]
            learned = ["".join(unescape(t[s["start"] : s["end"]]) for s in own or []) for t, own in zip(texts, spans)]
            return {
                "conv_id": ids,
                "n_turns": [len(own) for own in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in own)) for own in turns],
                "loss_chars": [len(text) for text in learned],
                "loss_sha256": [digest(text) for text in learned],
                "formatted_chars": [len(text) for text in texts],
            }

        return apply

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return map_rows(formatted.select("conv_id", "formatted", "loss_spans"), make, schema)
