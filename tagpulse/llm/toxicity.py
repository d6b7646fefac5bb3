"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech,
the end of a clause, or nothing.  Small transducers each rewrite one aspect,
for instance an insult after a negation into a denied insult, and are
composed into one machine.  Its output in each clause counts towards the
text's score by weights learned from labelled texts, so the machine judges
matched clauses and not lone words.

Insults are learned too, as words or as beginnings of words, which covers
languages that inflect or compound.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.batches import carried_schema
from tagpulse.llm.samples import sample_per_class

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"

# Words that the grammar knows beforehand, in the four languages it is used for.
WORDS = {
    THREAT: "kill murder destroy strangle töten umbringen tuer matar",
    TARGET: "you your he she they him her them du dich ihr dir tu toi vous vos usted ustedes ellos",
    NEGATION: "not never nobody isn't aren't wasn't don't nicht kein keine niemals pas jamais nunca jamás",
    REPORT: "said says wrote called claims sagte schrieb nannte dit écrit dijo escribió llamó",
}

# Labelled documents of each class to learn from, at most, and their longest
# text in characters.
SAMPLE_DOCS = 5_000
SAMPLE_CHARS = 50_000
# Learned beginnings of words have this many letters; words count as a whole, too.
STEM_LETTERS = range(4, 8)
# A term is learned if this many toxic texts have it, and if its odds there
# are at least e to this power times those elsewhere.
LEAST_TEXTS = 5
LEAST_LOG_ODDS = 4.0
MOST_TERMS = 5_000
# Texts with at least this score count as toxic.
TOXIC_SCORE = 0.7


class Transducer:
    """A deterministic transducer; a symbol without an arc passes unchanged."""

    def __init__(self, arcs: dict[tuple[str, str], tuple[str, str]], start: str = "") -> None:
        self.arcs, self.start = arcs, start

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def compose(self, then: Transducer, symbols: Iterable[str]) -> Transducer:
        """The machine that feeds this one's output to ``then``."""
        arcs, waiting, seen = {}, [(self.start, then.start)], set()
        while waiting:
            pair = waiting.pop()
            if pair in seen:
                continue
            seen.add(pair)
            for symbol in symbols:
                first, middle = self.step(pair[0], symbol)
                second, out = then.step(pair[1], middle)
                arcs["/".join(pair), symbol] = ("/".join((first, second)), out)
                waiting.append((first, second))
        return Transducer(arcs, f"{self.start}/{then.start}")


def _marker(mark: str, prefix: str) -> Transducer:
    """After ``mark``, insults and threats get ``prefix`` until the clause ends."""
    arcs = {("", mark): ("on", mark), ("on", END): ("", END)}
    for kind in (INSULT, THREAT):
        for before in ("", "denied "):
            arcs["on", before + kind] = ("on", f"{prefix} {before}{kind}")
    return Transducer(arcs)


SYMBOLS = (INSULT, THREAT, TARGET, NEGATION, REPORT, END)
GRAMMAR = (
    _marker(NEGATION, "denied")
    .compose(_marker(REPORT, "reported"), SYMBOLS)
    .compose(_marker(TARGET, "aimed"), SYMBOLS)
)

# What the machine can find in a clause, with the weight to start from.
FINDINGS = {"insult": 3.0, "aimed insult": 4.0, "threat": 1.0, "aimed threat": 3.0, "denied": 1.5, "reported": 1.5}
BIAS = -3.0


def _finding(out: str) -> str | None:
    if INSULT not in out and THREAT not in out:
        return None
    return next((kind for kind in ("denied", "reported") if kind in out), out)


@dataclass
class Lexicon:
    """Terms by their first four letters; a term ending in ``*`` is a stem."""

    terms: dict[str, str]
    by_start: dict[str, list[tuple[str, str]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        for term, symbol in self.terms.items():
            self.by_start[term.rstrip("*")[:4]].append((term, symbol))

    def symbol(self, word: str) -> str | None:
        for term, symbol in self.by_start.get(word[:4], ()):
            if word == term or term[-1] == "*" and word.startswith(term[:-1]):
                return symbol
        return None


# Characters around a word that aren't part of it, and those that end a clause.
AROUND = ".,;:!?|\"()[]{}<>#*$%&-_~…«»„“”¿¡"
CLAUSE_ENDS = tuple(".,;:!?|")


def findings(text: str, lexicon: Lexicon) -> list[int]:
    """How often each of ``FINDINGS`` occurs in the text's clauses."""
    counts = dict.fromkeys(FINDINGS, 0)
    words = text.lower().split()
    starts = lexicon.by_start
    hits = [
        i
        for i, w in enumerate(words)
        if w[:4] in starts or (w[0] in AROUND or w[-1] in AROUND) and w.strip(AROUND)[:4] in starts
    ]
    marked = [(i, symbol) for i in hits if (symbol := lexicon.symbol(words[i].strip(AROUND)))]
    if any(symbol in (INSULT, THREAT) for _, symbol in marked):
        state, last = GRAMMAR.start, 0
        for i, symbol in marked:
            if any(w.endswith(CLAUSE_ENDS) for w in words[last:i]):
                state, _ = GRAMMAR.step(state, END)
            state, out = GRAMMAR.step(state, symbol)
            last = i
            if found := _finding(out):
                counts[found] += 1
    return list(counts.values())


@dataclass
class Grammar:
    """The learned lexicon and the weights of the machine's findings."""

    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(counts) @ self.weights, -500, 500)))


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.hstack([np.log2(1 + counts), np.ones((len(counts), 1))])


def _terms(text: str) -> set[str]:
    words = {w.strip(AROUND) for w in text.lower().split()}
    return words | {w[:k] + "*" for w in words for k in STEM_LETTERS if len(w) > k}


def learn_insults(sample: DataFrame, sizes: dict[int, int]) -> list[str]:
    """Terms that are far more common in toxic texts of
    ``sample(text, toxic)``, which has ``sizes[toxic]`` rows of each class."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                counts[toxic].update(_terms(text))
            # a term must be in toxic texts, but their counts may come from other batches
            terms = list(counts[0] | counts[1])
            columns = [pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], names=["term", "bad", "good"])

    odds = F.log((F.col("bad") + 0.5) / (sizes.get(1, 0) - F.col("bad") + 0.5)) - F.log(
        (F.col("good") + 0.5) / (sizes.get(0, 0) - F.col("good") + 0.5)
    )
    rows = (
        sample.select("toxic", "text")
        .mapInArrow(counted, "term string, bad long, good long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") >= LEAST_TEXTS) & (F.length("term") > 2))
        .withColumn("odds", odds)
        .where(F.col("odds") >= LEAST_LOG_ODDS)
        .orderBy((F.col("odds") * F.sqrt("bad")).desc(), "term")
        .limit(MOST_TERMS)
        .collect()
    )
    return [row["term"] for row in rows]


def _fit(counts: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the starting weights.

    Each text counts as often as the number of texts that it stands for.
    """
    prior = np.array([*FINDINGS.values(), BIAS])
    x, weights = _inputs(counts), prior.copy()

    def loss(w: np.ndarray) -> float:
        return stands_for @ (np.logaddexp(0, x @ w) - toxic * (x @ w)) + ridge / 2 * ((w - prior) ** 2).sum()

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (stands_for * (toxic - p)) - ridge * (weights - prior)
        step = np.linalg.solve((x * (stands_for * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(prior)), slope)
        # a full step from where the scores are all near 0 or 1 leads too far
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-9:
            break
    return weights


def train(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
) -> Grammar:
    """Learn insults and weights from ``labels(doc_id, toxic)``.

    At most ``sample_docs`` labelled documents of each class are used, those
    of up to ``sample_chars`` characters, and one row of each id.  They are weighted by the share of
    their class that was taken, so scores follow the real mix of the classes.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = sample_per_class(known, "toxic", sample_docs)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") <= sample_chars)
        .select("doc_id", "text", "toxic")
        .dropDuplicates(["doc_id"])
        .persist()
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    terms = {w: symbol for symbol, words in WORDS.items() for w in words.split()}
    if sizes.get(1):
        terms |= dict.fromkeys(learn_insults(sample, sizes), INSULT)
    lexicon = Lexicon(terms)
    rows = sorted(_counted(sample, ["doc_id", "toxic"], lexicon).collect())
    sample.unpersist()
    counts = np.array([r["counts"] for r in rows], float).reshape(len(rows), len(FINDINGS))
    stands_for = np.array([max(1.0, totals[r["toxic"]] / sample_docs) for r in rows])
    return Grammar(lexicon, _fit(counts, np.array([r["toxic"] for r in rows], float), stands_for))


def _counted(docs: DataFrame, columns: list[str], lexicon: Lexicon) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [findings(text.as_py() or "", lexicon) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(counts, pa.list_(pa.int32()))], names=[*columns, "counts"]
            )

    needed = docs.select(*dict.fromkeys([*columns, "text"]))
    return needed.mapInArrow(counted, carried_schema(docs, columns, "counts array<int>"))


def score(docs: DataFrame, grammar: Grammar, carried: list[str] | None = None) -> DataFrame:
    """The columns ``carried`` (``doc_id`` alone by default), ``counts`` and
    ``score`` for every row of ``docs``, which needs a column ``text``.

    ``counts`` has the number of each of ``FINDINGS``, ``score`` lies between
    0 and 1.  A null or empty text has no findings.  Other columns are ignored.
    """
    *weights, bias = grammar.weights.tolist()
    counts = F.col("counts")
    total = sum((F.log2(1 + F.get(counts, k)) * w for k, w in enumerate(weights)), F.lit(bias))
    columns = carried or ["doc_id"]
    return _counted(docs, columns, grammar.lexicon).select(
        *columns, "counts", (1 / (1 + F.exp(-total))).alias("score")
    )
