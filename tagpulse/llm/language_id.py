"""Language identification by prediction by partial matching (PPM).

One variable-order byte model per language is trained on labelled texts and
then frozen.  A text's code length under a model is the number of bits that
an arithmetic coder driven by that model would need for it; the language
with the shortest code wins.

The context trees are compiled into two dense tables, one that maps the last
bytes to a context and one that holds the code length of every next byte, so
scoring a text is two look-ups per byte for all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.batches import carried_schema, slices, text_bytes
from tagpulse.llm.samples import MOST_CLASSES, sample_per_class

UNDETERMINED = "und"
ORDER = 3
# Labelled documents that a language's model is trained on, at most, and the
# most characters that such a document may have.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 50_000


def symbol_table(data: np.ndarray) -> np.ndarray:
    """Map each byte to a symbol: A-Z as a-z, digits as one, white space and
    control characters as symbol 0, bytes never seen as one more symbol."""
    fold = np.arange(256)
    fold[65:91] += 32
    fold[48:58] = 48
    fold[:33] = 32
    seen = np.unique(fold[data])
    seen = seen[seen != 32]
    table = np.full(256, len(seen) + 1, np.int32)
    table[32] = 0
    table[seen] = np.arange(1, len(seen) + 1)
    return table[fold].astype(np.int32)


def _contexts(symbols: np.ndarray, order: int, base: int) -> np.ndarray:
    """The last ``order`` symbols before every position as one number; white
    space stands before the start."""
    code = np.zeros(len(symbols), np.int32)
    for back in range(order, 0, -1):
        code *= base
        code[back:] += symbols[:-back]
    return code


class PartialMatching:
    """Frozen per-language context trees, compiled to dense tables."""

    def __init__(self, texts: dict[str, list[bytes]], order: int = ORDER) -> None:
        self.order = order
        self.languages = sorted(texts)
        joined = {k: np.frombuffer(b"\n".join(v), np.uint8) for k, v in texts.items()}
        everything = np.concatenate([*joined.values(), np.zeros(0, np.uint8)])
        self.symbols = symbol_table(everything)
        self.base = int(self.symbols.max()) + 1
        streams = [self.symbols[joined[k]] for k in self.languages]
        # contexts of full length that any language has seen, in one numbering
        codes = [_contexts(s, order, self.base) for s in streams]
        known = np.unique(np.concatenate([*codes, np.zeros(1, np.int32)]))
        self.state = np.full(self.base**order, len(known), np.int32)
        self.state[known] = np.arange(len(known))
        bits = [self._compile(s, known) for s in streams]
        self.bits = np.stack(bits, axis=-1).astype(np.float32).reshape(-1, len(bits)) if bits else None

    def _compile(self, stream: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Code length of each symbol in each known context, and in a last
        row for unknown contexts.

        A context that has seen ``n`` symbols, ``d`` of them distinct, gives
        a seen symbol its count over ``n + d`` and the escape ``d`` over
        ``n + d``; the escape's share is spread by the next shorter context
        over the symbols not seen here.
        """
        base = self.base
        shorter = np.full((1, base), 1.0 / base)
        for order in range(self.order + 1):
            contexts = _contexts(stream, order, base)
            if order < self.order:
                size, rows = base**order, contexts
            else:
                size, rows = len(known), np.searchsorted(known, contexts)
            counts = np.bincount(rows.astype(np.int64) * base + stream, minlength=size * base)
            counts = counts.reshape(size, base).astype(np.float64)
            # the shorter context leaves out the oldest symbol
            below = np.arange(size) if order < self.order else known
            below = shorter[below % max(1, base ** (order - 1)) if order else np.zeros(size, int)]
            seen = counts > 0
            total, distinct = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
            rest = np.where(seen, 0, below)
            left = rest.sum(1, keepdims=True)
            escape = np.where(left > 0, distinct / np.maximum(total + distinct, 1), 0)
            own = counts / np.maximum(total, 1) * (1 - escape)
            table = np.where(total > 0, own + escape * rest / np.where(left > 0, left, 1), below)
            shorter = table
        # a context that no language has seen falls back to the symbol's frequency
        unknown = np.bincount(stream, minlength=base) + 1.0
        unknown /= unknown.sum()
        return -np.log2(np.maximum(np.vstack([table, unknown[None, :]]), 1e-12))

    def code_lengths(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Bits of each text under each language's model."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if not len(full) or not self.languages:
            return out
        symbols = self.symbols[data]
        code = np.zeros(len(symbols), np.int32)
        for back in range(self.order, 0, -1):
            code *= self.base
            before = np.zeros_like(symbols)
            before[back:] = symbols[:-back]
            for first in range(back):  # texts start after white space
                at = offsets[full] + first
                before[at[at < offsets[full + 1]]] = 0
            code += before
        bits = self.bits[self.state[code] * self.base + symbols]
        out[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        return out


def _has_letter(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    lower = data | 32
    ascii_letters = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for i in np.flatnonzero(~found):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def train(
    labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS, most_languages: int = MOST_CLASSES
) -> PartialMatching:
    """Fit the models on ``labelled(text, lang)``.

    At most ``docs_per_language`` different texts of each language are used,
    those of up to ``sample_chars`` characters, and at most ``most_languages``
    languages, the most frequent ones.  So the models have the same size for a
    corpus of any size.
    """
    known = labelled.select("lang", "text").where(F.col("lang").isNotNull() & (F.length("text") <= sample_chars))
    rows = sample_per_class(known, "lang", docs_per_language, "text", most_languages).orderBy("lang", "text").collect()
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return PartialMatching(texts)


def identify(docs: DataFrame, model: PartialMatching, carried: list[str] | None = None) -> DataFrame:
    """The columns ``carried`` (``doc_id`` alone by default), ``lang_pred`` and
    ``score`` for every row of ``docs``, which needs a column ``text``.

    ``score`` is the probability of the chosen language if all learned ones
    are equally likely beforehand.  A text that is null, empty or without a
    letter gets ``und`` and score 0, and so does every text if no language
    was learned.  Other columns of ``docs`` are ignored.
    """
    columns = carried or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        names = np.array([*frozen.languages, UNDETERMINED], object)
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            best, score = [], []
            for a, b in slices(offsets):
                part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                bits = frozen.code_lengths(own, part)
                known = _has_letter(own, part) & bool(frozen.languages)
                if frozen.languages:
                    least = bits.min(axis=1, keepdims=True)
                    share = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
                    best.append(np.where(known, bits.argmin(axis=1), len(names) - 1))
                    score.append(np.where(known, share, 0.0))
                else:
                    best.append(np.zeros(b - a, int))
                    score.append(np.zeros(b - a))
            yield pa.RecordBatch.from_arrays(
                [
                    *map(batch.column, columns),
                    pa.array(names[np.concatenate([*best, np.zeros(0, int)]).astype(int)], pa.string()),
                    pa.array(np.concatenate([*score, np.zeros(0)]), pa.float64()),
                ],
                names=[*columns, "lang_pred", "score"],
            )

    schema = carried_schema(docs, columns, "lang_pred string", "score double")
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(scored, schema)
