"""Chat formatting by incremental rendering of a template seen as a black box.

A template is any function from a list of turns to a string.  To find out where
each turn's text landed, the conversation is rendered one turn longer each
time and consecutive outputs are compared: what was added is that turn's span.
The same step rendered with a one-character probe in place of the text shows
what the template puts before and after it, so the text itself is located too.
A template whose longer output doesn't begin with the shorter one rewrites
history (some drop earlier reasoning, for example); that is detected and
reported, since spans found before would then be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PROBE = "\ue000"
START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat tokenizers read as control tokens.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_PLAIN = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Break every control string with a backslash after its first character.

    One that already has backslashes there gets one more, so ``unescape``
    restores any text exactly.
    """
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def chat_template(turns: list[Turn]) -> str:
    """Each turn between a start mark with its role and an end mark."""
    return "".join(f"{START}{quote(role, safe=' ')}\n{escape(text)}{END}\n" for role, text in turns)


def read_back(formatted: str) -> list[Turn]:
    """The turns of a string made by ``chat_template``."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendered(NamedTuple):
    formatted: str
    #: (start, end) of each turn's text in ``formatted``; None if history was rewritten.
    spans: list[tuple[int, int]] | None


def render(turns: list[Turn], template: Callable[[list[Turn]], str]) -> Rendered:
    """Render ever longer prefixes and locate the text of each turn."""
    out, spans = template([]), []
    for n, (role, _) in enumerate(turns, 1):
        longer = template(turns[:n])
        probed = template([*turns[:n - 1], (role, PROBE)])
        if not (longer.startswith(out) and probed.startswith(out)):
            return Rendered(template(turns), None)
        before, found, after = probed[len(out):].partition(PROBE)
        end = len(longer) - len(after)
        if not (found and longer.startswith(before, len(out)) and longer.endswith(after)
                and len(out) + len(before) <= end):
            return Rendered(template(turns), None)
        spans.append((len(out) + len(before), end))
        out = longer
    return Rendered(out, spans)


FORMATTED = ("conv_id long, formatted string, rewrites_history boolean, "
             "loss_spans array<struct<start: int, end: int>>")


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = chat_template,
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: the formatted string and the spans to learn from.

    Uses conv_id, turn, role and text; other columns are ignored.  loss_spans
    covers the text of each ``learn_from`` turn, as code-point offsets, and is
    null where the template rewrites history.

    - Turns are ordered by turn; null comes first, ties go by role, then text.
    - Repeated rows are kept as turns of their own.  A null role or text counts
      as empty.  An empty table gives no row.
    - A conversation is one training example and is rendered in one task;
      different conversations spread freely.
    """
    def run(batches):
        for b in batches:
            out = {"conv_id": b.column("conv_id"), "formatted": [], "rewrites_history": [], "loss_spans": []}
            for conversation in b.column("turns"):
                said = [(t["role"], t["text"]) for t in conversation.as_py()]
                formatted, spans = render(said, template)
                out["formatted"].append(formatted)
                out["rewrites_history"].append(spans is None)
                out["loss_spans"].append(None if spans is None else [
                    {"start": a, "end": z} for (role, _), (a, z) in zip(said, spans) if role == learn_from])
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(said)).alias("turns"))
    return whole.mapInArrow(run, FORMATTED)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text to learn from.

    For comparing a formatted corpus with its source without keeping both:
    turns_sha256 covers role, newline, text and newline of each turn, and
    loss_sha256 the unescaped text under the loss spans.
    """
    def run(batches):
        from hashlib import sha256

        def digest(text: str) -> str:
            return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

        for b in batches:
            rows = []
            for r in b.to_pylist():
                said = read_back(r["formatted"])
                loss = "".join(unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_spans"] or [])
                rows.append({"conv_id": r["conv_id"], "n_turns": len(said),
                             "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in said)),
                             "loss_chars": len(loss), "loss_sha256": digest(loss),
                             "formatted_chars": len(r["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, DIGESTS)
