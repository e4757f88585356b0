"""Score texts for toxicity with a weighted grammar of clauses.

Words first become symbols: insults by stems that labelled texts teach, and small word lists for
harm, targets, negation and reported speech. Small transducers then read each clause, one after another: a
harm and its target are a threat, a negated or reported attack is marked as such, and an insult with a
target is aimed. They are composed into one machine, so a clause is read once. What counts are the clauses
with an attack and how it stands in them, not single words; the labels decide the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.language import LETTERS
from demandlens.llm.source_audit import LOWER, TERM, UPPER
from demandlens.llm.tables import saved, table
from demandlens.llm.transducer import Transducer
from demandlens.llm.words import scan, slices

OTHER, INSULT, THREAT, AIMED, DENIED, QUOTED, HARM, TARGET, NEGATION, REPORT = range(10)
ATTACKS = (INSULT, THREAT, AIMED, DENIED, QUOTED)
#: Words of English, German, French and Spanish behind each symbol.
WORDS = {
    HARM: "kill hurt destroy beat töten umbringen verletzen tuer blesser détruire matar herir destruir",
    TARGET: "you your yourself du dich dir euch sie tu toi te vous tú te usted ustedes",
    NEGATION: "not no never isn aren don nicht kein keine nie ne pas jamais no nunca",
    REPORT: "said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
CLAUSE_ENDS = b".!?;:\n"
#: Weights of attacks before any label is seen, and how many labelled texts they are worth.
PRIOR, PRIOR_ROWS = (1.0, 1.5, 1.5, 0.3, 0.3), 1.0
THREAT_WEIGHT = 5.0
STEM_CHARS = (3, 12)
LEAST_CONTEXTS, LEAST_RATIO = 4, 20
TOXIC = 0.7

Machine = dict[tuple[int, int], tuple[int, int]]


def machine(states: int, step: Callable[[int, int], tuple[int, int]]) -> Machine:
    """A transducer as a table: (state, symbol) to (next state, output symbol). State 0 starts a clause."""
    return {(state, symbol): step(state, symbol) for state in range(states) for symbol in range(10)}


def threats(left: int, symbol: int) -> tuple[int, int]:
    """A harm and a target within three words are a threat; the target gives it out."""
    if symbol == HARM:
        return 3, OTHER
    return (0, THREAT) if left and symbol == TARGET else (max(left - 1, 0), symbol)


def denials(left: int, symbol: int) -> tuple[int, int]:
    """An attack up to four words after a negation is denied."""
    if symbol == NEGATION:
        return 4, OTHER
    return max(left - 1, 0), DENIED if left and symbol in (INSULT, THREAT) else symbol


def reports(reported: int, symbol: int) -> tuple[int, int]:
    """An attack after a verb of speech is quoted, until the clause ends."""
    if symbol == REPORT:
        return 1, OTHER
    return reported, QUOTED if reported and symbol in (INSULT, THREAT) else symbol


def aims(seen: int, symbol: int) -> tuple[int, int]:
    """An insult and a target in one clause, in any order, are aimed. ``seen``: 1 a target, 2 an insult."""
    if symbol == TARGET:
        return 1, AIMED if seen == 2 else OTHER
    if symbol == INSULT:
        return (1, AIMED) if seen == 1 else (2, INSULT)
    return seen, symbol


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that reads like ``first`` with its output read by ``second``."""
    numbers, out, todo = {(0, 0): 0}, {}, [(0, 0)]
    for a, b in todo:  # grows as new pairs of states turn up
        for symbol in range(10):
            next_a, between = first[a, symbol]
            next_b, given = second[b, between]
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            out[numbers[a, b], symbol] = numbers[next_a, next_b], given
    return out


GRAMMAR = compose(compose(machine(4, threats), machine(5, denials)), compose(machine(2, reports), machine(3, aims)))


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with their weights, and the weights of attacks (the last is the constant)."""

    stems: list[bytes]
    stem_weights: np.ndarray
    weights: np.ndarray


def choose_stems(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Stems that stand for themselves, from the number of toxic and clean contexts of each candidate.

    The shortest candidates win, drawn out as long as they keep nine tenths of their toxic contexts: ``tras`` becomes
    ``trash``, but a stem with many endings stays.
    """
    longer: dict[str, list[str]] = {}
    for stem in counts:
        longer.setdefault(stem[:-1], []).append(stem)
    chosen: set[str] = set()
    covered = lambda stem: any(stem[:k] in chosen for k in range(1, len(stem)))
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if not covered(stem):
            while drawn := [s for s in longer.get(stem, ()) if counts[s][0] >= 0.9 * counts[stem][0]]:
                stem = drawn[0]
            chosen.add(stem)
    return [s for s in sorted(chosen, key=str.encode) if not covered(s)]


def insult_stems(sample: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Word beginnings that are at least ``LEAST_RATIO`` times as common in toxic texts as in clean ones, with their log odds.

    What counts is in how many contexts, after how many different words, a stem occurs, so copies of a text
    count once. The odds are those at the low end of what the counts allow: rare stems weigh little.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    pairs = sample.select("toxic", words.alias("words")).select("toxic", F.inline(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))))
    contexts = saved(pairs.where(F.length("word") >= STEM_CHARS[0]).groupBy("word", "before").agg(
        F.max("toxic").alias("t"), (1 - F.min("toxic")).alias("c")).groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "contexts")
    toxic, clean = contexts.agg(F.sum("t"), F.sum("c")).first()
    begins = F.transform(F.sequence(F.lit(STEM_CHARS[0]), F.least(F.length("word"), F.lit(STEM_CHARS[1]))), lambda k: F.left("word", k))
    counts = contexts.select("t", "c", F.explode(begins).alias("stem")).groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    telling = counts.where((F.col("t") >= LEAST_CONTEXTS) & (F.col("t") * (clean or 0) >= LEAST_RATIO * (toxic or 0) * (F.col("c") + 0.5)))
    held = {r.stem: (r.t, r.c) for r in telling.collect()}  # bounded by the sample
    stems = choose_stems(held)
    odds = [np.log((t - t ** 0.5) / toxic * clean / (c + 1)) for t, c in map(held.get, stems)]
    return [s.encode() for s in stems], np.maximum(np.array(odds, float), 0.0)


def attack_counter(stems: list[bytes], stem_weights: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to the summed weights of their clauses, one column per kind of attack."""
    insults = Transducer.build(stems)
    kinds = {word.encode(): symbol for symbol, words in WORDS.items() for word in words.split()}
    listed = Transducer.build(sorted(kinds))
    symbols = np.array([kinds[word] for word in sorted(kinds)] + [OTHER])
    ends = np.isin(np.arange(256), list(CLAUSE_ENDS))

    def count(texts: pa.Array) -> np.ndarray:
        words = scan(texts, LETTERS)
        out = np.zeros((len(texts), len(ATTACKS)))
        if not len(words.start):
            return out
        every = np.arange(len(words.start))
        insult = insults.ordinals(words, every, begins=True)
        symbol = np.where(insult >= 0, INSULT, symbols[listed.ordinals(words, every)])
        weight = np.where(insult >= 0, np.append(stem_weights, 0.0)[insult], THREAT_WEIGHT)
        breaks = np.cumsum(ends[words.data])[words.start]
        edges = np.flatnonzero((np.diff(breaks) > 0) | (np.diff(words.text) > 0)) + 1
        edges = np.concatenate([[0], edges, [len(every)]])
        attacks = np.unique(np.searchsorted(edges, np.flatnonzero((symbol == INSULT) | (symbol == HARM)), side="right") - 1)
        for clause in attacks:
            a, b = edges[clause], edges[clause + 1]
            state, strongest, heaviest = 0, [0.0] * len(ATTACKS), 0.0
            for s, w in zip(symbol[a:b].tolist(), weight[a:b].tolist()):
                state, given = GRAMMAR[state, s]
                if s == INSULT:
                    heaviest = max(heaviest, w)
                if OTHER < given <= QUOTED:  # a target gives out the insult before it
                    strongest[given - 1] = max(strongest[given - 1], heaviest if s == TARGET and given == AIMED else w)
            out[words.text[a]] += strongest
        return out

    return count


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the attacks, drawn towards ``PRIOR``. Without rows, texts without attacks are clean."""
    start = np.array([*PRIOR, -3.0])
    x, w = np.column_stack([x, np.ones(len(x))]), start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + PRIOR_ROWS * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PRIOR_ROWS * np.eye(len(w)), slope)
        w = w - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    w[:-1] = np.maximum(w[:-1], 0.0)  # an attack never makes a text look cleaner
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows_per_label: int = 4000) -> ToxicityModel:
    """Learn insult stems and weights from about ``rows_per_label`` rows of each label, chosen by a hash of the id.

    Rows without an id, label or text are left out; an id with several labels counts as toxic if one says so. Without labels there are
    no stems, and only threats score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").groupBy("id").agg(
        F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, rows_per_label / max(sizes.get(1, 1), 1)).otherwise(rows_per_label / max(sizes.get(0, 1), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))  # about two times rows_per_label rows
    sample = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id"), "labelled")
    stems, stem_weights = insult_stems(sample) if len(sizes) == 2 else ([], np.zeros(0))
    found = attacks(sample, stems, stem_weights, "id", carry="toxic").toArrow()
    x = np.array(found["attacks"].to_pylist(), float).reshape(-1, len(ATTACKS))
    return ToxicityModel(stems, stem_weights, fit_weights(x, found["toxic"].to_numpy().astype(float)))


def attacks(docs: DataFrame, stems: list[bytes], stem_weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", carry: str | None = None) -> DataFrame:
    """``attacks`` of every row: the summed weight of its clauses per kind in ``ATTACKS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = attack_counter(stems, stem_weights)
        for rows in slices(batches, "text"):
            yield pa.record_batch([*rows.drop_columns(["text"]).columns, pa.array(counter(rows["text"]).tolist(), pa.list_(pa.float64()))],
                                  names=[*[c for c in rows.schema.names if c != "text"], "attacks"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), *([F.col(carry).cast("int").alias(carry)] if carry else []), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id long, {f'{carry} int, ' if carry else ''}attacks array<double>").withColumnRenamed("id", id_col)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that each text is toxic: ``id_col``, ``score`` (0 to 1) and ``attacks``.

    A null, empty or wordless text has no attacks and the score of any clean text. Only the text counts; other columns are ignored.
    """
    total = F.lit(float(model.weights[-1]))
    for k, weight in enumerate(model.weights[:-1].tolist()):
        total = total + F.col("attacks")[k] * weight
    return attacks(docs, model.stems, model.stem_weights, id_col, text_col).withColumn("score", 1 / (1 + F.exp(-total)))


def held_out(id_col: str = "doc_id") -> Column:
    """The third of rows that training leaves out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
