"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length, every window is classified from
its bytes, and the text's language is the one with the highest mean probability
over all its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.convnet import ConvNet
from reviewlake.llm.samples import sample_per_label

UNDETERMINED = "und"
WINDOW = 128
SPACE = 32
WIDTHS, FILTERS = (2, 4), 8
PAD = max(WIDTHS) - 1
#: Windows scored together; their responses stay within the processor's cache.
TOGETHER = 256
LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> np.ndarray:
    """(windows, WINDOW + PAD) bytes; the last window is filled up with spaces, and all end in PAD more."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, -(-len(raw) // WINDOW))
    filled = np.full(n * WINDOW, SPACE, np.uint8)
    filled[:len(raw)] = raw
    return np.pad(filled.reshape(n, WINDOW), ((0, 0), (0, PAD)), constant_values=SPACE)


class LanguageModel:
    def __init__(self, languages: list[str]):
        self.languages = languages
        self.net = ConvNet(vocabulary=256, classes=len(languages), widths=WIDTHS, filters=FILTERS, dim=8)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int) -> LanguageModel:
        texts = [r[None, :WINDOW].astype(np.int64) for r in rows]
        self.net.train(texts, labels, epochs, pad_symbol=SPACE)
        taps = self.net.projected[0].reshape(256, -1, 2, FILTERS)
        #: Every pair of neighbouring bytes' part in the filters: half as many look-ups as byte by byte.
        self.pairs = (taps[:, None, :, 0] + taps[None, :, :, 1]).reshape(1 << 16, -1).T.copy()
        return self

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Each window's highest response per filter, as ``ConvNet.features`` has them."""
        pairs = (rows[:, :-1].astype(np.intp) << 8) | rows[:, 1:]
        within = pairs[:, :WINDOW]
        two = [t.take(within).max(axis=1) for t in self.pairs[:FILTERS]]
        four = [(front.take(within) + back.take(pairs[:, 2:])).max(axis=1)
                for front, back in zip(self.pairs[FILTERS:2 * FILTERS], self.pairs[2 * FILTERS:])]
        return np.stack(two + four, axis=1)

    def window_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Class probabilities of every window, a batch of fixed-length windows at a time."""
        return self.net.probabilities(np.concatenate(
            [self.features(rows[at:at + TOGETHER]) for at in range(0, len(rows), TOGETHER)]))

    def classify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        cut = [windows(t or "") for t in texts]
        starts = np.cumsum([0] + [len(w) for w in cut[:-1]])
        sums = np.add.reduceat(self.window_probabilities(np.concatenate(cut)), starts, axis=0)
        mean = sums / np.array([len(w) for w in cut])[:, None]
        best = mean.argmax(axis=1)
        known = [bool(t and LETTER.search(t)) for t in texts]
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                [float(m[b]) if k else 0.0 for m, b, k in zip(mean, best, known)])


def fit_language_model(labelled: DataFrame, per_language: int = 1500, windows_each: int = 3,
                       epochs: int = 4) -> LanguageModel | None:
    """Train on windows drawn from about ``per_language`` documents of each language.

    ``labelled`` has doc_id, text and lang; rows without a language or without
    text teach nothing.  Whole texts are the pool that the ``windows_each``
    windows are drawn from.  None if no row is labelled.
    """
    def draw(batches):
        for b in batches:
            out_lang, out_rows = [], []
            for doc_id, lang, text in zip(*(b.column(c) for c in ("doc_id", "lang", "text"))):
                cut = windows(text.as_py())
                random = np.random.default_rng(abs(doc_id.as_py() or 0))
                for k in random.choice(len(cut), min(windows_each, len(cut)), replace=False):
                    out_lang.append(lang.as_py())
                    out_rows.append(cut[k].tobytes())
            yield pa.RecordBatch.from_pydict({"lang": out_lang, "bytes": out_rows}, schema=schema)

    schema = pa.schema([("lang", pa.string()), ("bytes", pa.binary())])
    usable = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").where(
        F.length("text") > 0)
    drawn = sample_per_label(usable, "lang", "doc_id", per_language).mapInArrow(draw, "lang string, bytes binary")
    sample = sorted((r["lang"], bytes(r["bytes"])) for r in drawn.collect())
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    rows = np.stack([np.frombuffer(b, np.uint8) for _, b in sample])
    labels = np.array([languages.index(lang) for lang, _ in sample])
    return LanguageModel(languages).fit(rows, labels, epochs)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text and nothing else.

    Uses doc_id and text; other columns are ignored.  A text that is null or
    has no letter gets ``und`` with score 0, and so does every text if there is
    no model.  Repeated rows get equal answers; an empty table gives no row.
    """
    def run(batches):
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                texts = part.column("text").to_pylist()
                langs, scores = model.classify(texts) if model else (
                    [UNDETERMINED] * len(texts), [0.0] * len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text doesn't get ``und``, each judged for itself.

    A row without a ``lang`` gets the one its text is written in, as far as the
    model can tell; a given ``lang`` stays.  Without a model no language can be
    told, so every text with a letter stays as it is.  An empty table stays empty.
    """
    @F.arrow_udf("string")
    def language_of(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256).to_pylist()
            out += model.classify(part)[0] if model else [
                None if t and LETTER.search(t) else UNDETERMINED for t in part]
        return pa.array(out, pa.string())

    # Called nondeterministic so that Spark doesn't classify once for the filter and again for the column.
    judged = docs.select(F.struct(*docs.columns).alias("row"), language_of.asNondeterministic()("text").alias("told"))
    return judged.where(~F.col("told").eqNullSafe(UNDETERMINED)).select(
        *[F.coalesce("row.lang", "told").alias(c) if c == "lang" else F.col("row").getField(c).alias(c)
          for c in docs.columns])
