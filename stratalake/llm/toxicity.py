"""Toxicity by a weighted grammar of insults, threats and what surrounds them.

A clause's words become symbols: insult, threat, target, negation, report or other.
Small transducers, composed into one, rewrite and weigh the symbols: an insult after
a negation or inside reported speech counts little, one aimed at somebody counts more,
and a threat counts only with a target, which may stand before or after it.  A text's weight is the sum over its matched
clauses, turned into a probability by a curve fitted to labelled texts.

Function words are listed below.  Insults are learned from labelled texts, since every
corpus and language has its own: as word stems, or whole where a word is too short for one.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.llm.folds import hash_sample, held_out
from stratalake.session import read_input, ship_package

#: English, German, French and Spanish function words of the grammar.
TARGETS = ("you your you're u he she they him her them du dich dir ihr euch sie er tu toi te vous il elle ils tú ti usted ustedes él ella ellos").split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca ningún".split()
REPORTS = "said says called calls wrote quoted reported sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
THREATS = ("kill kills killed killing murder murders murdered murdering strangle strangles strangled strangling "
           "shoot shoots shooting stab stabs stabbed stabbing slaughter slaughters slaughtered slaughtering behead beheads beheaded beheading "
           "umbringen umbringe umbringst umbringt umzubringen umgebracht töten töte tötest tötet getötet "
           "erschießen erschieße erschießt erschossen erstechen ersteche ersticht erstochen erwürgen erwürge erwürgt "
           "tuer tuerai tueras tuera tuerons tuerez tueront poignarder poignarderai poignardé égorger égorgerai égorgé étrangler étranglerai étranglé "
           "matar mato mataré matarás matará mataremos matarán matando apuñalar apuñalaré apuñalado degollar degollaré degollado estrangular estrangularé").split()
#: Labelled texts per class from which insults are learned.
TEXTS_PER_LABEL = 4000
STEM_LENGTHS = range(4, 9)

#: Words of the grammar itself, which are never insults.
FUNCTION_WORDS = frozenset(TARGETS + NEGATIONS + REPORTS)

_WORDS = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


def word_stems(word: str) -> list[str]:
    """The forms under which a word can be an insult: its stems, or a short word as a whole; none for function words."""
    if word in FUNCTION_WORDS:
        return []
    if len(word) < STEM_LENGTHS[0]:
        return [word]
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)]


@dataclass
class Transducer:
    """Deterministic transducer; a missing arc keeps the state and copies the symbol."""

    arcs: dict[tuple[int, str], tuple[int, str]] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


class Composed:
    """Transducers applied one to another's output, as one machine whose arcs are worked out once."""

    def __init__(self, *machines: Transducer):
        self.machines = machines
        self.arcs: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}

    def run(self, symbols: list[str]) -> list[str]:
        state, out = (0,) * len(self.machines), []
        for symbol in symbols:
            arc = self.arcs.get((state, symbol))
            if arc is None:
                following, written = [], symbol
                for machine, own in zip(self.machines, state):
                    own, written = machine.step(own, written)
                    following.append(own)
                arc = self.arcs[state, symbol] = tuple(following), written
            state = arc[0]
            out.append(arc[1])
        return out


def aiming() -> Transducer:
    """Aims every insult and threat that comes after a target."""
    target = Transducer({(0, "target"): (1, "target")})
    for symbol, aimed in (("insult", "aimed insult"), ("threat", "aimed threat"), ("weak threat", "weak")):
        target.arcs[1, symbol] = 1, aimed
    return target


def clause_grammar(reach: int = 3) -> Composed:
    """Negation weakens the next ``reach`` words, reported speech the rest of its clause."""
    negation, report = Transducer(), Transducer()
    weaker = {"insult": "weak", "threat": "weak threat"}
    for left in range(reach + 1):
        negation.arcs[left, "negation"] = reach, "other"
        for symbol in ("insult", "threat", "target", "report", "other"):
            negation.arcs[left, symbol] = max(0, left - 1), weaker.get(symbol, symbol) if left else symbol
    report.arcs[0, "report"] = 1, "other"
    for symbol, weak in weaker.items():
        report.arcs[1, symbol] = 1, weak
    return Composed(negation, report, aiming())


#: What each symbol that leaves the grammar adds to its clause.
WEIGHTS = {"insult": 1.0, "aimed insult": 1.5, "weak": 0.5, "aimed threat": 1.5}


class ToxicGrammar:
    """Weighs texts with the clause grammar over learned ``insults`` (stem to weight)."""

    def __init__(self, insults: dict[str, float], slope: float = 4.0, offset: float = -2.0):
        self.insults, self.slope, self.offset = insults, slope, offset

    def _prepare(self) -> None:
        self.symbols = {w: s for words, s in ((TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"), (THREATS, "threat")) for w in words}
        self.finder = ahocorasick.Automaton()
        for stem in {*self.insults, *THREATS}:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()
        self.grammar, self.backward = clause_grammar(), Composed(aiming())

    def _insult(self, word: str) -> float:
        return max((self.insults.get(stem, 0.0) for stem in word_stems(word)), default=0.0)

    def matched_clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """(start, end, weight) of every clause that holds an insult or threat, in the lower-cased text."""
        if not hasattr(self, "finder"):
            self._prepare()
        text = text.lower()
        done = -1
        for last, length in self.finder.iter(text):
            first = last - length + 1
            if first < done or first and text[first - 1].isalnum():
                continue
            if length < STEM_LENGTHS[0] and text[last + 1:last + 2].isalnum():
                continue
            start = max((text.rfind(mark, max(done, 0), first) for mark in ".!?;:\n"), default=-1) + 1
            start = max(start, done, 0)
            stop = _CLAUSE_END.search(text, last)
            done = stop.end() if stop else len(text)
            words = _WORDS.findall(text, start, done)
            insults = [self._insult(w) for w in words]
            written = self.grammar.run(["insult" if i else self.symbols.get(w, "other") for w, i in zip(words, insults)])
            written = self.backward.run(written[::-1])[::-1]        # targets that follow
            yield start, done, sum(WEIGHTS.get(s, 0.0) * (i or 1.0) for s, i in zip(written, insults))

    def weight(self, text: str | None) -> float:
        return sum(w for _, _, w in self.matched_clauses(text)) if text else 0.0

    def score(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sqrt(weight) + self.offset, -30, 30)))


def learn_insults(toxic: list[set[str]], clean: list[set[str]], evidence: float = 12.0, cover: int = 4) -> dict[str, float]:
    """Word stems and short words that mark toxic texts, with weights up to 1; texts are given as sets of words.

    A stem needs a log-likelihood ratio of ``evidence`` over chance.  Stems are taken in
    order of it while some toxic texts still hold fewer than ``cover`` of those taken, so
    words that merely accompany an insult add nothing.  Texts of one kind alone teach nothing.
    """
    if not toxic or not clean:
        return {}

    def stems(words: set[str]) -> Counter:
        return Counter(stem for w in words for stem in word_stems(w))

    holders: dict[str, list[int]] = defaultdict(list)
    seen: Counter = Counter()
    for i, words in enumerate(toxic):
        for stem, count in stems(words).items():
            holders[stem].append(i)
            seen[stem] += min(3, count)
    against: Counter = Counter()
    for words in clean:
        against.update(s for s in stems(words) if s in holders)
    chance = len(toxic) / max(1, len(toxic) + len(clean))
    ranked = []
    for stem, texts in holders.items():
        hits, misses = seen[stem], 3 * against[stem]
        if len(texts) < 3 or hits < 9 * misses:
            continue
        share = (hits + 0.5) / (hits + misses + 1)
        ratio = hits * math.log(share / chance) + misses * math.log((1 - share) / (1 - chance))
        if ratio >= evidence:
            ranked.append((-len(texts), -ratio, -len(stem), stem))
    covered = [0] * len(toxic)
    found: dict[str, float] = {}
    for *_, stem in sorted(ranked):
        fresh = sum(covered[i] < cover for i in holders[stem])
        if fresh < 3 or fresh < 0.2 * len(holders[stem]) or any(
                min(len(stem), len(f)) >= STEM_LENGTHS[0] and (stem.startswith(f) or f.startswith(stem)) for f in found):
            continue
        for i in holders[stem]:
            covered[i] += 1
        odds = math.log((len(holders[stem]) + 0.5) / (len(toxic) + 1)) - math.log((against[stem] + 0.5) / (len(clean) + 1))
        found[stem] = min(1.0, max(0.1, odds / 4))
    return found


def fit_curve(weights: np.ndarray, labels: np.ndarray, steps: int = 5000) -> tuple[float, float]:
    """Slope and offset of the logistic curve from the root of a text's weight to its label."""
    x, slope, offset = np.sqrt(weights), 1.0, -1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))) - labels
        slope -= float((error * x).mean())
        offset -= float(error.mean())
    return max(slope, 0.1), offset


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_label: int = TEXTS_PER_LABEL) -> ToxicGrammar:
    """Learn from at most ``per_label`` texts of each class, drawn by hash outside the held-out fold.

    Unless there are texts of both classes no insult is learned, and the listed threats are
    scored by a standard curve.
    """
    ship_package(spark)
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id")).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = F.broadcast(hash_sample(known, "label", per_label))     # bounded by per_label
    sample = docs.select("doc_id", "text").join(picked, "doc_id").where(F.col("text").isNotNull()).select("label", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [" ".join(sorted(set(_WORDS.findall(t.lower())))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.string())], ["label", "words"])

    texts = sample.mapInArrow(words, "label int, words string").distinct().collect()
    texts.sort()
    insults = learn_insults(*([set(r["words"].split(" ")) for r in texts if r["label"] == v] for v in (1, 0)))
    grammar = ToxicGrammar(insults)
    if len({r["label"] for r in texts}) < 2:
        return grammar
    rows = weigh_texts(sample, grammar, "label").collect()
    grammar.slope, grammar.offset = fit_curve(np.array([r["weight"] for r in rows]), np.array([r["label"] for r in rows]))
    return grammar


def weigh_texts(docs: DataFrame, grammar: ToxicGrammar, key: str = "doc_id") -> DataFrame:
    """``key`` and the weight of its matched clauses for every row of ``docs``."""
    insults = grammar.insults

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicGrammar(insults)
        for batch in batches:
            weights = [own.weight(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], [key, "weight"])

    return docs.select(F.col(key).cast("bigint"), "text").mapInArrow(weigh, f"{key} bigint, weight double")


def score_toxicity(spark: SparkSession, docs: DataFrame, grammar: ToxicGrammar) -> DataFrame:
    """doc_id, weight and score (0 to 1) for every row of ``docs``; reads doc_id and text only.

    Null and empty texts match no clause and get the lowest score.
    """
    ship_package(spark)
    weighed = weigh_texts(docs, grammar)
    score = 1 / (1 + F.exp(-(F.sqrt("weight") * grammar.slope + grammar.offset)))
    return weighed.withColumn("score", score)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and score every document."""
    docs, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    scored = score_toxicity(spark, docs, learn_toxicity(spark, docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
