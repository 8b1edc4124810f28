"""Language identification by character models.

Each language has a character model with interpolated Kneser-Ney smoothing.
All models share sorted arrays of hashed character sequences, one per length,
with one column of probabilities per language, so one search in an array
scores a character in every language.  A text gets the language whose
cross-entropy per character is lowest; if even that is higher than texts of
the language ever have it, the text is rejected.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ORDER = 4
DISCOUNT = 0.75
SAMPLE_TEXTS = 400
SAMPLE_CHARACTERS = 20_000
PIECE_CHARACTERS = 4_000
PIECES = 5
# Characters times languages, and bytes of text, that are scored at once.
SCORED_CELLS = 1 << 20
SCORED_BYTES = 1 << 22
UNKNOWN = "und"
SPREAD = 6.0
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point of the lower-case letter for each code point; a space for what is no letter or mark."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for point in range(0x110000):
        if unicodedata.category(char := chr(point))[0] in "LM":
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in a row, each word and text led by one space, and where each text ends."""
    points = [np.frombuffer((" " + (t or "") + " ").encode("utf-32-le", "replace"), dtype=np.uint32) for t in texts]
    ends = np.cumsum([len(p) for p in points])
    chars = _letters()[np.concatenate(points)] if points else np.zeros(0, np.uint32)
    keep = np.ones(len(chars), dtype=bool)
    keep[1:] = (chars[1:] != SPACE) | (chars[:-1] != SPACE)
    keep[ends[:-1]] = True
    return chars[keep], np.cumsum(keep)[ends - 1] if len(texts) else ends


def sequence_hashes(chars: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each place from the ``length``-th on."""
    out = np.zeros(len(chars) - length + 1, dtype=np.uint64)
    for k in range(length):
        out = (out ^ chars[k:k + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Models:
    """Character models of several languages over shared sorted hash arrays."""

    languages: list[str]
    sequences: list[np.ndarray] = field(default_factory=list)  # by length, sorted hashes
    chances: list[np.ndarray] = field(default_factory=list)  # log probability of the last character, per language
    contexts: list[np.ndarray] = field(default_factory=list)  # sorted hashes of what stands before
    backoffs: list[np.ndarray] = field(default_factory=list)  # log weight of the next shorter model, per language
    unseen: float = 0.0
    usual: np.ndarray | None = None  # mean and standard deviation of the cost of a character, per language
    margin: float = 0.0

    def costs(self, chars: np.ndarray) -> np.ndarray:
        """Negative log probability of each character given those before, per language."""
        total = np.zeros((len(chars), len(self.languages)), dtype=np.float32)
        order = len(self.sequences)
        todo = np.arange(len(chars))
        if len(chars) >= order:
            known = self.sequences[-1]
            wanted = sequence_hashes(chars, order)
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            missed = known[place] != wanted
            np.negative(self.chances[-1][place], out=total[order - 1:])
            todo = np.flatnonzero(missed) + order - 1
            total[todo] = 0
            self._step_down(total, chars, todo, order)
            todo = np.concatenate([np.arange(order - 1), todo])
        for length in range(order - 1, 0, -1):
            hashes = sequence_hashes(chars, length) if len(chars) >= length else np.zeros(0, np.uint64)
            short, todo = todo[todo < length - 1], todo[todo >= length - 1]
            known = self.sequences[length - 1]
            place = np.minimum(np.searchsorted(known, wanted := hashes[todo - length + 1]), len(known) - 1)
            hit = known[place] == wanted
            total[todo[hit]] -= self.chances[length - 1][place[hit]]
            self._step_down(total, chars, todo := todo[~hit], length)
            todo = np.concatenate([short, todo])
        total[todo] -= self.unseen
        return total

    def _step_down(self, total: np.ndarray, chars: np.ndarray, todo: np.ndarray, length: int) -> None:
        """Add what it costs to leave the sequences of ``length`` for shorter ones."""
        if length > 1 and len(todo):
            before = sequence_hashes(chars, length - 1)[todo - length + 1]
            known = self.contexts[length - 1]
            place = np.minimum(np.searchsorted(known, before), len(known) - 1)
            hit = known[place] == before
            total[todo[hit]] -= self.backoffs[length - 1][place[hit]]

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each of some texts."""
        languages, scores, accepted = [], np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        chars, ends = characters(texts)
        begins = np.concatenate(([0], ends[:-1]))
        sums = np.zeros((len(texts), len(self.languages)))
        step, before = max(1024, SCORED_CELLS // len(self.languages)), len(self.sequences) - 1
        for at in range(0, len(chars), step):
            # A few characters more, as the cost of one depends on those before it.
            shared = min(at, before)
            costs = self.costs(chars[at - shared:at + step])[shared:]
            inside = begins[slice(*np.searchsorted(begins, (at, at + step)))] - at
            costs[inside] = 0  # the leading space says nothing
            pieces = inside if len(inside) and inside[0] == 0 else np.concatenate(([0], inside)).astype(np.int64)
            owner = np.searchsorted(begins, pieces + at, side="right") - 1
            sums[owner] += np.add.reduceat(costs, pieces, axis=0, dtype=np.float64)
        letters = np.add.reduceat((chars != SPACE).astype(np.int64), begins)
        lengths = np.maximum(ends - begins - 1, 1)
        entropy = sums / lengths[:, None]
        best = entropy.argmin(axis=1)
        odds = np.exp(entropy.min(axis=1)[:, None] - entropy)
        for i, n in enumerate(letters):
            languages.append(self.languages[best[i]] if n else UNKNOWN)
            if n:
                scores[i] = 1 / odds[i].sum()
                mean, deviation = self.usual[best[i]] if self.usual is not None else (np.inf, 0.0)
                accepted[i] = entropy[i, best[i]] <= mean + self.margin + SPREAD * deviation / np.sqrt(lengths[i])
        return languages, scores, accepted


def _distinct(chars: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct sequences of a length, the places where one of each starts, and how often they occur."""
    return np.unique(sequence_hashes(chars, length), return_index=True, return_counts=True)


def fit(texts: dict[str, list[str]], order: int = ORDER, discount: float = DISCOUNT) -> Models:
    """Models of the languages from some texts of each.

    Every fourth text of a language sets what its cross-entropy usually is;
    the others train its model.
    """
    models = Models(sorted(texts))
    if not texts:
        return models
    chars = [characters([t for i, t in enumerate(texts[name]) if i % 4 or len(texts[name]) < 8])[0]
             for name in models.languages]
    chars = [np.concatenate([c, np.full(order + 1, SPACE, c.dtype)]) for c in chars]
    models.unseen = -np.log(1 + len(np.unique(np.concatenate(chars))))
    shorter_chance = np.zeros((0, len(chars)))
    for length in range(1, order + 1):
        counts = []
        for c in chars:
            if length == order:
                hashes, _, often = _distinct(c, length)
            else:  # shorter sequences count by how many different characters stand before them
                _, starts, _ = _distinct(c, length + 1)
                hashes, often = np.unique(sequence_hashes(c, length)[starts + 1], return_counts=True)
            counts.append((hashes, often))
        joined = np.concatenate(chars)
        hashes, starts, _ = _distinct(joined, length)
        if length > 1:
            shorter = sequence_hashes(joined, length - 1)
            contexts, context = np.unique(shorter[starts], return_inverse=True)
            rest = shorter_chance[np.searchsorted(models.sequences[-1], shorter[starts + 1])]
        else:
            contexts, context = np.zeros(1, np.uint64), np.zeros(len(hashes), np.int64)
            rest = np.full((len(hashes), len(chars)), np.exp(models.unseen))
        chance, weight = np.zeros((len(hashes), len(chars))), np.ones((len(contexts), len(chars)))
        for k, (own, often) in enumerate(counts):
            seen = np.zeros(len(hashes))
            seen[np.searchsorted(hashes, own)] = often
            total = np.bincount(context, weights=seen, minlength=len(contexts))
            kinds = np.bincount(context, weights=seen > 0, minlength=len(contexts))
            weight[:, k] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            chance[:, k] = (np.maximum(seen - discount, 0) / np.maximum(total, 1)[context]
                            + weight[context, k] * rest[:, k])
        shorter_chance = chance
        models.sequences.append(hashes)
        models.chances.append(np.log(chance).astype(np.float32))
        models.contexts.append(contexts)
        models.backoffs.append(np.log(weight).astype(np.float32))
    _calibrate(models, texts)
    return models


def _calibrate(models: Models, texts: dict[str, list[str]]) -> None:
    """Accept every text that was held back from training, with some room."""
    usual, over = [], []
    for k, name in enumerate(models.languages):
        held = [t for i, t in enumerate(texts[name]) if not i % 4 or len(texts[name]) < 8]
        chars, ends = characters(held)
        costs = models.costs(chars)[:, k].astype(np.float64)
        mean, deviation = costs.mean(), costs.std()
        begins = np.concatenate(([0], ends[:-1]))
        lengths = np.maximum(ends - begins, 1)
        usual.append((mean, deviation))
        over.append(np.max(np.add.reduceat(costs, begins) / lengths - mean - SPREAD * deviation / np.sqrt(lengths)))
    models.usual, models.margin = np.array(usual), max(0.0, *over) + 0.25


def sample_texts(labelled: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang",
                 per_language: int = SAMPLE_TEXTS, longest: int = SAMPLE_CHARACTERS) -> dict[str, list[str]]:
    """At most ``per_language`` texts of each language, chosen by a hash of the id.

    Texts of up to ``longest`` characters are taken whole.  Where a language
    has too few of them, pieces from several places of its longer texts fill
    up, so every language is there.  At most ``per_language * longest``
    characters a language reach the Spark driver, and two counts for each.
    """
    usable = labelled.where(F.col(language).isNotNull() & (F.length(F.trim(text)) > 0))
    length = F.length(text)
    whole = length <= longest
    names = usable.groupBy(F.col(language).alias("name")).agg(
        F.count_if(whole).alias("whole"), F.count_if(~whole).alias("long")).collect()
    if not names:
        return {}
    # A share of each language that holds a few more than needed, so that ranking sees few rows.
    shares, long_shares, pieces = {}, {}, {}
    for r in names:
        missing = max(0, per_language - r["whole"])
        shares[r["name"]] = (2 * per_language + 20) / max(1, r["whole"])
        long_shares[r["name"]] = (2 * ceil(missing / PIECES) + 20) / max(1, r["long"]) if missing else 0.0
        pieces[r["name"]] = max(PIECES, ceil(missing / max(1, r["long"])))
    of = lambda facts: F.create_map(*[F.lit(x) for pair in facts.items() for x in pair])[F.col(language)]
    key = F.when(F.col(id).isNull(), F.xxhash64(F.lit(7), F.col(text))).otherwise(F.xxhash64(F.lit(7), F.col(id)))
    dice = F.pmod(key, F.lit(1 << 30)) / (1 << 30)
    size = min(longest, PIECE_CHARACTERS)
    count = F.least(of(pieces), F.floor(length / size).cast("int"))
    cut = F.transform(F.sequence(F.lit(0), count - 1),
                      lambda i: F.substring(text, F.floor(i * (length / count)).cast("int") + 1, F.lit(size)))
    drawn = usable.where(dice < F.when(whole, of(shares)).otherwise(of(long_shares))).select(
        F.col(language).alias("name"), (~whole).alias("cut"), dice.alias("dice"),
        F.explode(F.when(whole, F.array(text)).otherwise(cut)).alias("text"))
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy("cut", "dice", "text")))
    texts: dict[str, list[str]] = {}
    for row in ranked.where(F.col("rank") <= per_language).orderBy("name", "rank").toLocalIterator():
        texts.setdefault(row["name"], []).append(row["text"])
    return texts


def identify(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` from 0 to 1 and ``accepted``.

    Whole texts are scored, a bounded number of characters at a time.  A null text or one without letters is ``und``
    with score 0 and not accepted.  Any other gets the nearest language, also
    if it is rejected.  Without models every text is ``und``.  Columns named
    like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang_pred:string,score:double,accepted:boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        # Few texts at once, and fewer where they are long.
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
        at = 0
        while at < len(texts) and shared.value.languages:
            room = (sizes[at - 1] if at else 0) + SCORED_BYTES
            end = max(at + 1, min(at + 64, int(np.searchsorted(sizes, room, side="right"))))
            part, at = slice(at, end), end
            names[part], scores[part], accepted[part] = shared.value.judge(texts[part].to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                                          ["lang_pred", "score", "accepted"])

    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    # Not deterministic for the planner, so that a filter on the result doesn't judge again.
    return (docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), judged.asNondeterministic()(F.col(text)).alias("judged"))
            .select(*columns, "judged.lang_pred", "judged.score", "judged.accepted"))
