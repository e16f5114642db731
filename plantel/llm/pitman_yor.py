"""Score texts with a hierarchical Pitman-Yor language model.

The model reads a text as words, A-Z in lower case, and one end.  Each word
comes from the restaurant of the word before it.  All of these restaurants
share one parent, whose dishes are the words known by sight (the end and the
most frequent words) and one dish for every other word.  Words outside that
vocabulary also share one restaurant as context.

Below these, each pair with a word outside that vocabulary is counted on its own.
Every such word has a restaurant for what follows it, and every word known by
sight has one for the other words that follow it.  They have no discount, so
their predictions follow from the counts and need no seating.

Which other word it is comes from a second restaurant, whose parent spells
words: restaurants over bytes, where the context of the last three bytes backs
off to the last two, the last one, and a shared root.  A word's tables are the
customers of the spelling restaurants, so those learn from the variety of
words rather than from frequent ones.

* Word counts of all training texts are summed within each task, then by word;
  pairs of neighbours likewise, as pairs of dishes.
* Seating is sampled by Gibbs sweeps: the customers of a dish are seated again
  given the tables of all other dishes.  All dishes of a sweep move at once, so
  they see the others as the sweep before left them.  Probabilities are averaged
  over the samples after burn-in.
* The pair and spelling models are tables of fixed size and are sent to all
  workers, with the most frequent words.  Other words of a text meet their
  counts in a join.
* A pair outside the pair model meets its training count where all texts with it
  meet: with its second word's count, or by pair if that word is frequent.  Each
  text sends a pair once, as little more than one number.

``score`` is the log10 probability of the whole text.  ``base_score`` is that
of single words with one added to every count.  A null or empty text is its
end alone.  Without training texts every spelling is equally likely.
Repeated rows are scored one by one; extra columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.llm.textarrays import Texts, mix, slices, texts_of
from plantel.session import cut_lineage

# Symbols of the spelling model: start of a word, its end, rare bytes, then the most frequent bytes.
SYMBOLS = 48
START, END, RARE = 0, 1, 2

DISCOUNT, STRENGTH = 0.7, 1.0
PAIR_STRENGTH = 50.0
OUTER_SWEEPS = 2
SWEEPS, BURN_IN = 6, 2

FREQUENT_WORDS = 100_000
TASK_WORDS = 500_000

# Dishes of the word restaurants: any word not known by sight, the end of a text, then the most frequent words.
DISHES = 2048
OTHER_WORD, TEXT_END = 0, 1
LONGEST_BY_SIGHT = 64

# Codes of second words in pairs outside the pair model lie below this bit, which tells that the first is none known by sight.
AFTER_OTHER = 1 << 17


@dataclass
class Spelling:
    """``log_probs[code]`` is the log10 probability of a byte after three others; see ``spell``."""

    symbol: np.ndarray
    log_probs: np.ndarray
    log_rare: float

    def score(self, words: Texts) -> np.ndarray:
        """Log10 probability of the spelling of each word."""
        codes, bounds = self.spell(words)
        total = np.concatenate(([0.0], np.cumsum(self.log_probs[codes] + np.where(codes % SYMBOLS == RARE, self.log_rare, 0), dtype=np.float64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    def spell(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For every byte and end of every word a code of three symbols before it and its own."""
        lengths = np.diff(words.bounds)
        begins = np.concatenate(([0], np.cumsum(lengths + 4)))
        flat = np.full(begins[-1], START, np.int32)
        flat[np.arange(len(words.data)) + np.repeat(begins[:-1] + 3 - words.bounds[:-1], lengths)] = self.symbol[words.data]
        flat[begins[1:] - 1] = END
        codes = ((flat[:-3] * SYMBOLS + flat[1:-2]) * SYMBOLS + flat[2:-1]) * SYMBOLS + flat[3:] if len(flat) else flat
        spelled = np.ones(len(codes), dtype=bool)
        spelled[(begins[1:-1] - 3)[:, None] + np.arange(3)] = False
        return codes[spelled], np.concatenate(([0], np.cumsum(lengths + 1)))


def seat(customers: np.ndarray, others: np.ndarray, base: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Seat the customers of every dish again, given the ``others`` tables of its restaurant.  Returns the dish's tables.

    The first eight customers of a dish sit down one by one; after that an
    eighth more at a time, as their chance of opening a table hardly changes.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = 1
    open_ = np.flatnonzero(customers > seated)
    while len(open_):
        arriving = np.minimum(customers[open_] - seated, max(1, seated // 8))
        fresh = (STRENGTH + DISCOUNT * (others[open_] + tables[open_])) * base[open_]
        tables[open_] += random.binomial(arriving, fresh / (fresh + np.maximum(seated - DISCOUNT * tables[open_], 1e-9)))
        seated += max(1, seated // 8)
        open_ = open_[customers[open_] > seated]
    return tables


def predictive(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probabilities of the dishes in each restaurant (last axis: dishes)."""
    back_off = STRENGTH + DISCOUNT * tables.sum(axis=-1, keepdims=True)
    return (customers - DISCOUNT * tables + back_off * parent) / (STRENGTH + customers.sum(axis=-1, keepdims=True))


def seat_dense(customers: np.ndarray, before: np.ndarray, parent: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """``seat`` for an array whose last axis lists the dishes of one restaurant, with its tables ``before``."""
    at = np.flatnonzero(customers)
    others = before.sum(axis=-1, keepdims=True) - before
    tables = np.zeros(customers.shape, np.int64)
    tables.flat[at] = seat(customers.flat[at].astype(np.int64), others.flat[at], np.broadcast_to(parent, customers.shape).flat[at], random)
    return tables


def log10(probabilities: np.ndarray) -> np.ndarray:
    """Logarithms as single floats; what can't happen gets the least of them."""
    return np.log10(np.maximum(probabilities, 1e-37)).astype(np.float32)


def _seat_contexts(root: np.ndarray):
    """Seats all restaurants whose context ends with the same symbol, and averages their predictions."""

    def contexts(key: tuple, table: pa.Table) -> pa.Table:
        last = key[0].as_py()
        random = np.random.default_rng(last)
        three = np.zeros((SYMBOLS, SYMBOLS, SYMBOLS), np.int64)
        code = table.column("code").to_numpy()
        three[code // SYMBOLS**3, code // SYMBOLS**2 % SYMBOLS, code % SYMBOLS] = table.column("n").to_numpy()
        by_one = predictive(np.zeros(SYMBOLS), np.zeros(SYMBOLS), root)
        by_two = np.broadcast_to(by_one, (SYMBOLS, SYMBOLS))
        tables_three = np.minimum(three, 1)
        tables_two = np.minimum(tables_three.sum(axis=0), 1)
        tables_one = np.minimum(tables_two.sum(axis=0), 1)
        mean = np.zeros(three.shape)
        for sweep in range(SWEEPS):
            tables_three = seat_dense(three, tables_three, by_two, random)
            two = tables_three.sum(axis=0)
            tables_two = seat_dense(two, tables_two, by_one, random)
            one = tables_two.sum(axis=0)
            tables_one = seat_dense(one, tables_one, root, random)
            by_one = predictive(one, tables_one, root)
            by_two = predictive(two, tables_two, by_one)
            if sweep >= BURN_IN:
                mean += predictive(three, tables_three, by_two)
        logs = log10(mean / (SWEEPS - BURN_IN))
        return pa.table({"last": pa.array([last], pa.int32()), "log_probs": [logs.tobytes()]})

    return contexts


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the end of a text is the empty word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def told() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts[b""] += 1
                counts.update((text.as_py() or "").encode().lower().split())
                if len(counts) > TASK_WORDS:
                    yield told()
        yield told()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_spelling(words: DataFrame) -> tuple[Spelling, int]:
    """Alternate between seating the words and the spelling restaurants; also returns the words' tables."""
    context = words.sparkSession.sparkContext

    def count_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            n = np.bincount(texts_of(batch.column("word")).data, minlength=256)
            yield pa.RecordBatch.from_pydict({"byte": pa.array(range(256), pa.int32()), "n": pa.array(n, pa.int64())})

    used = np.zeros(256, np.int64)
    for row in words.select("word").mapInArrow(count_bytes, "byte int, n long").groupBy("byte").sum("n").collect():
        used[row[0]] = row[1]
    frequent = np.argsort(-used, kind="stable")[: SYMBOLS - 3]
    symbol = np.full(256, RARE, np.int32)
    symbol[frequent] = np.arange(3, SYMBOLS)
    spelling = Spelling(symbol, np.full(SYMBOLS**4, -np.log10(SYMBOLS), np.float32), -np.log10(256 - len(frequent)))
    n_tables = words.count()

    for sweep in range(OUTER_SWEEPS):
        shipped = context.broadcast((spelling, n_tables))

        def serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, elsewhere = shipped.value
            codes_seen = np.zeros(SYMBOLS**4, np.int64)
            n_tables = 0
            random = np.random.default_rng((sweep, TaskContext.get().partitionId()))
            for batch in slices(batches, "word"):
                spelled = texts_of(batch.column("word"))
                tables = seat_words(model, spelled, batch.column("n").to_numpy(), elsewhere, random) if sweep else np.ones(batch.num_rows, np.int64)
                codes, bounds = model.spell(spelled)
                codes_seen += np.bincount(codes, weights=np.repeat(tables, np.diff(bounds)), minlength=len(codes_seen)).astype(np.int64)
                n_tables += tables.sum()
            found = np.flatnonzero(codes_seen)
            yield pa.RecordBatch.from_pydict({"code": pa.array([-1, *found], pa.int32()), "n": pa.array([n_tables, *codes_seen[found]], pa.int64())})

        counts = cut_lineage(words.mapInArrow(serve, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")), words.sparkSession, "spelling-counts")
        symbols = np.zeros(SYMBOLS, np.int64)
        for row in counts.filter("code >= 0").groupBy((F.col("code") % SYMBOLS).alias("symbol")).agg(F.count("*").alias("n")).collect():
            symbols[row.symbol] = row.n
        random = np.random.default_rng(sweep)
        even = np.full(SYMBOLS, 1 / (SYMBOLS - 1))
        even[START] = 0
        root = predictive(symbols, seat_dense(symbols, np.minimum(symbols, 1), even, random), even)
        n_tables = counts.filter("code = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        log_probs = np.broadcast_to(log10(root), (SYMBOLS,) * 4).copy()
        last = (F.floor(F.col("code") / SYMBOLS) % SYMBOLS).cast("int")
        for row in counts.filter("code >= 0").groupBy(last.alias("last")).applyInArrow(_seat_contexts(root), "last int, log_probs binary").toLocalIterator():
            log_probs[:, :, row.last] = np.frombuffer(row.log_probs, np.float32).reshape((SYMBOLS,) * 3)
        spelling = Spelling(symbol, log_probs.ravel(), spelling.log_rare)
    return spelling, n_tables


def seat_words(spelling: Spelling, words: Texts, n: np.ndarray, n_tables: int, random: np.random.Generator) -> np.ndarray:
    """Tables of each word in the restaurant of words that are spelled, which has ``n_tables`` in all."""
    return seat(n, np.full(len(n), max(0, n_tables - 1)), 10 ** spelling.score(words), random)


@dataclass
class Sight:
    """The words known by sight: sorted hashes and their dishes."""

    hashes: np.ndarray
    dishes: np.ndarray

    @staticmethod
    def of(words: pa.Array) -> Sight:
        """``words`` without the end, most frequent first."""
        spelled = texts_of(words)
        hashes = spelled.hashes(spelled.bounds[:-1], spelled.bounds[1:]).view(np.int64)
        order = np.argsort(hashes)
        return Sight(hashes[order], order + TEXT_END + 1)

    def read(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code of the dish before and its own for every word and end, and where each text begins.

        ``hashes`` are those of all words, ``first`` the offset of each text's first word.
        """
        texts = np.arange(len(first))
        dishes = np.full(len(hashes) + len(first) - 1, TEXT_END)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            dishes[np.arange(len(hashes)) + np.repeat(texts[:-1], np.diff(first))] = np.where(self.hashes[place] == hashes, self.dishes[place], OTHER_WORD)
        else:
            dishes[np.arange(len(hashes)) + np.repeat(texts[:-1], np.diff(first))] = OTHER_WORD
        return np.concatenate(([TEXT_END], dishes[:-1]))[: len(dishes)] * DISHES + dishes, first + texts


def count_pairs(texts: DataFrame, sight: Sight) -> DataFrame:
    """``pair`` (code of two dishes) and how often it occurs in all texts."""
    shipped = texts.sparkSession.sparkContext.broadcast(sight)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(DISHES**2, np.int64)
        for batch in slices(batches):
            read = texts_of(batch.column("text"), lower=True)
            starts, ends, first = read.words()
            pairs, n = np.unique(shipped.value.read(read.hashes(starts, ends).view(np.int64), first)[0], return_counts=True)
            counts[pairs] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(found, pa.int32()), "n": counts[found]})

    return texts.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def learn_pairs(pairs: DataFrame) -> np.ndarray:
    """Log10 probability of every dish after every other, as ``DISHES`` rows of ``DISHES``."""
    spark = pairs.sparkSession
    context, dish = F.floor(F.col("pair") / DISHES).cast("int"), F.col("pair") % DISHES

    def sums(column: F.Column, value: str) -> np.ndarray:
        """One number for each dish."""
        total = np.zeros(DISHES, np.int64)
        for key, n in pairs.groupBy(column).agg(F.sum(value)).collect():
            total[key] = n
        return total

    even = np.full(DISHES, 1 / DISHES)
    pairs = cut_lineage(pairs.withColumns({"tables": F.lit(1).cast("long"), "sampled": F.lit(0).cast("long")}), spark, "pair-tables")
    customers = sums(context, "n")
    random = np.random.default_rng(DISHES)
    parent_tables = np.ones(DISHES, np.int64)
    chances = np.zeros((DISHES, DISHES))
    for sweep in range(SWEEPS + 1):
        served, tables = sums(dish, "tables"), sums(context, "tables")
        parent_tables = seat_dense(served, np.minimum(parent_tables, served), even, random)
        parent = predictive(served, parent_tables, even)
        if sweep > BURN_IN:
            for row, back_off in zip(chances, STRENGTH + DISCOUNT * tables):
                row += back_off * parent
        if sweep == SWEEPS:
            break
        shipped = spark.sparkContext.broadcast((tables, parent))

        def seat_again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables, parent = shipped.value
            random = np.random.default_rng((sweep, TaskContext.get().partitionId()))
            for batch in batches:
                pair, n, before, sampled = (batch.column(c).to_numpy() for c in ("pair", "n", "tables", "sampled"))
                now = seat(n, tables[pair // DISHES] - before, parent[pair % DISHES], random)
                yield pa.RecordBatch.from_pydict({"pair": pair, "n": n, "tables": now, "sampled": sampled + now * (sweep >= BURN_IN)})

        pairs = cut_lineage(pairs.mapInArrow(seat_again, pairs.schema), spark, "pair-tables")
    chances /= SWEEPS - BURN_IN
    seen = pairs.select("pair", (F.col("n") - DISCOUNT * F.col("sampled") / (SWEEPS - BURN_IN)).alias("own")).toArrow()
    chances.ravel()[seen.column("pair").to_numpy()] += seen.column("own").to_numpy()
    logs = np.empty(chances.shape, np.float32)
    for row, own, n in zip(logs, chances, customers):
        row[:] = log10(own / (STRENGTH + n))
    return logs


def score_words(words: DataFrame, spelling: Spelling, n_tables: int) -> DataFrame:
    """Hash, training count, mean tables and log10 probability of the spelling of every word."""
    shipped = words.sparkSession.sparkContext.broadcast(spelling)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slices(batches, "word"):
            spelled, n = texts_of(batch.column("word")), batch.column("n").to_numpy()
            tables = np.mean([seat_words(shipped.value, spelled, n, n_tables, random) for _ in range(SWEEPS - BURN_IN)], axis=0)
            yield pa.RecordBatch.from_pydict({"word": spelled.hashes(spelled.bounds[:-1], spelled.bounds[1:]).view(np.int64), "n": n, "tables": tables, "spelled": shipped.value.score(spelled)})

    return words.mapInArrow(score, "word long, n long, tables double, spelled double")


def pairs_in_texts(hashed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of every word and end, its hash, and that of the word before; ends and starts of texts have hash 0."""
    own = np.zeros(len(hashed) + len(first) - 1, np.int64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    own[np.arange(len(hashed)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = hashed
    return owner, own, np.concatenate(([0], own[:-1]))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` by a model learned from those where ``training`` is true."""
    spark = docs.sparkSession
    learned = docs.filter(training).select(F.col(text).cast("string").alias("text"))
    words = cut_lineage(count_words(learned), spark, "word-counts")
    n_tokens, n_types, end_n = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0))).first()

    by_sight = words.filter((F.col("word") != "") & (F.octet_length("word") <= LONGEST_BY_SIGHT)).orderBy(F.desc("n"), "word").limit(DISHES - 2).toArrow()
    sight = Sight.of(by_sight.column("word").combine_chunks())
    pairs = cut_lineage(count_pairs(learned, sight), spark, "pair-counts")
    after = learn_pairs(pairs).ravel()
    after_other = after[OTHER_WORD * DISHES : (OTHER_WORD + 1) * DISHES].astype(np.float64)
    # A text's score first takes each pair outside the pair model as new to its restaurant.
    for pair, n in pairs.filter((F.col("pair") % DISHES == OTHER_WORD) & (F.col("pair") >= DISHES)).collect():
        after[pair] -= np.log10(1 + n / PAIR_STRENGTH)

    spelled = words.filter("word != ''").join(F.broadcast(spark.createDataFrame(by_sight.select(["word"]))), "word", "left_anti")
    spelling, n_tables = learn_spelling(spelled)
    tables = cut_lineage(score_words(words.filter("word != ''"), spelling, n_tables), spark, "word-tables")
    seen = F.col("word").isin(sight.hashes.tolist())
    n_spelled, n_tables = tables.filter(~seen).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
    # The speller could also write the words known by sight and the end; their share goes to all others.
    no_word = Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64))
    spare = 1 - float(np.sum(10 ** spelling.score(texts_of(by_sight.column("word").combine_chunks())))) - float(10 ** spelling.score(no_word)[0])
    back_off = (STRENGTH + DISCOUNT * n_tables) / spare
    chance = (F.col("n") - DISCOUNT * F.col("tables") + back_off * F.pow(F.lit(10.0), "spelled")) / (STRENGTH + n_spelled)
    follows_new = -F.log10(1 + F.col("n") / PAIR_STRENGTH)
    known = tables.select("word", "n", "spelled", F.when(seen, 0.0).otherwise(F.log10(chance)).alias("log_prob"), F.when(seen, 0.0).otherwise(follows_new).alias("follows_new"))
    unseen = np.log10(back_off / (STRENGTH + n_spelled))

    frequent = known.select("word", "n", "log_prob", "follows_new").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    least = -np.log10(n_tokens + n_types + 1)
    shipped = spark.sparkContext.broadcast((spelling, sight, after, *(frequent.column(c).to_numpy() for c in ("word", "n", "log_prob", "follows_new"))))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, whose other words count as never seen, and one for each of its pairs outside the pair model."""
        spelling, sight, after, table, counts, log_probs, follows_new = shipped.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            texts = texts_of(batch.column("text"), lower=True)
            starts, ends, first = texts.words()
            hashed = texts.hashes(starts, ends).view(np.int64)
            pairs, begins = sight.read(hashed, first)
            in_context = np.concatenate(([0], np.cumsum(after[pairs], dtype=np.float64)))
            hashes, at, token = np.unique(hashed, return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(table, hashes), max(0, len(table) - 1))
            common = table[place] == hashes if len(table) else np.zeros(len(hashes), dtype=bool)
            base, full = np.full(len(hashes), least), np.zeros(len(hashes))
            base[common] += np.log10(counts[place[common]] + 1.0)
            full[common] = (log_probs + follows_new)[place[common]]
            at = at[~common]
            bounds = np.concatenate(([0], np.cumsum((ends - starts)[at])))
            spelled = Texts(texts.data[np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], np.diff(bounds))], bounds)
            full[~common] = spelling.score(spelled) + unseen

            sums = [np.concatenate(([0], np.cumsum(values[token]))) for values in (common, base, full)]
            n_common, base_score, full_score = (total[first[1:]] - total[first[:-1]] for total in sums)
            full_score = full_score + in_context[begins[1:]] - in_context[begins[:-1]]
            rows = row + np.arange(batch.num_rows)
            row += batch.num_rows
            whole = {"doc_id": batch.column("doc_id"), "n_tokens": np.diff(first) + 1, "n_known": n_common + (end_n > 0), "base_score": base_score + np.log10(end_n + 1.0) + least, "score": full_score}
            yield _parts(row=rows, word=rows, whole=pa.StructArray.from_arrays([pa.array(v) for v in whole.values()], list(whole)))

            owner, own, before = pairs_in_texts(hashed, first)
            is_word = np.ones(len(own), dtype=bool)
            is_word[begins[1:] - 1] = False
            codes, found = pairs % DISHES, np.ones(len(own), dtype=bool)
            other, follows_other = codes == OTHER_WORD, pairs // DISHES == OTHER_WORD
            codes[is_word] = np.where(other[is_word], DISHES + place[token], codes[is_word])
            found[is_word] = common[token] | ~other[is_word]
            codes += (other & follows_other) * AFTER_OTHER
            at = np.flatnonzero(other | follows_other)
            found = found[at]
            pair = mix(before[at].view(np.uint64) * np.uint64(3) + mix(own[at].view(np.uint64))) * np.uint64(2 * AFTER_OTHER) + codes[at].astype(np.uint64)
            word = np.where(found, pair.view(np.int64), own[at])
            before = np.where(found, 0, before[at] & ~1 | follows_other[at])
            # Equal pairs of a text come together; should one be split, its rows still add up.
            spread = mix(word.view(np.uint64) + mix(before.view(np.uint64))) >> np.uint64(17)
            order = np.argsort(owner[at].astype(np.uint64) << np.uint64(48) | (~found).astype(np.uint64) << np.uint64(47) | spread)
            owner, word, before, found = owner[at][order], word[order], before[order], found[order]
            new = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (word[1:] != word[:-1]) | (before[1:] != before[:-1])))) if len(at) else at
            sign = np.where(batch.column("training").to_numpy(zero_copy_only=False), 1, -1)
            yield _parts(before=pa.array(before[new], mask=found[new]), word=word[new], row=rows[owner[new]], times=np.diff(np.append(new, len(at))) * sign[owner[new]])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    # Dealt by word, the rows meet both the other rows of their pair and the count of their word.
    n_learned = F.sum(F.greatest("times", F.lit(0))).over(Window.partitionBy("word", "before"))
    parts = rows.mapInArrow(score, PARTS).repartition("word").withColumn("n_learned", n_learned).withColumn("times", F.abs("times"))
    gain = F.col("log_prob") + F.col("follows_new") - F.col("spelled") - float(unseen)
    parts = parts.join(known.select("word", "n", F.pow(F.lit(10.0), "log_prob").alias("chance"), gain.alias("gain")), "word", "left")

    elsewhere = 10 ** np.concatenate((after_other, frequent.column("log_prob").to_numpy()))
    elsewhere = spark.createDataFrame(pa.table({"code": pa.array(range(len(elsewhere)), pa.int64()), "elsewhere": elsewhere}))
    is_rare, is_pair = F.col("before").isNotNull(), F.col("whole").isNull()
    code = F.when(is_pair & ~is_rare, F.col("word").bitwiseAND(AFTER_OTHER - 1))
    parts = parts.withColumn("code", code).join(F.broadcast(elsewhere), "code", "left")
    follows_other = F.when(is_rare, F.col("before").bitwiseAND(1)).otherwise(F.col("word").bitwiseAND(AFTER_OTHER)) != 0
    expected = F.when(is_rare, F.col("chance")).otherwise(F.col("elsewhere")) * F.when(follows_other, float(10 ** after_other[OTHER_WORD])).otherwise(1.0)
    # What the training count of a pair adds to the score of a text.
    known_pair = F.when(F.col("n_learned") > 0, F.col("times") * F.log10(1 + F.col("n_learned") / (PAIR_STRENGTH * expected)))

    def total(part: str, of_rare: Column, *others: Column) -> Column:
        values = [F.col(f"whole.{part}"), F.when(is_rare & F.col("n").isNotNull(), F.col("times") * of_rare), *others]
        return sum(F.coalesce(F.sum(value), F.lit(0)) for value in values).alias(part)

    return parts.groupBy("row").agg(
        F.max("whole.doc_id").alias("doc_id"), F.sum("whole.n_tokens").alias("n_tokens"), total("n_known", F.lit(1)), F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        total("base_score", F.log10(F.col("n") + 1.0)), total("score", F.col("gain"), known_pair),
    ).drop("row")


# Shuffle files come out smallest with the columns in this order.
PARTS = "before long, word long, row long, times int, whole struct<doc_id: long, n_tokens: long, n_known: long, base_score: double, score: double>"


def _parts(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch with the columns of ``PARTS``; those not given are null.

    ``word`` is the hash of a word outside the frequent ones, with that of the
    word ``before`` it.  Other pairs have no ``before``: their ``word`` is a hash
    of both words that ends with the code of the second.  ``times`` is below zero
    in texts that aren't learned from.
    """
    whole = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()})
    types = {"before": pa.int64(), "word": pa.int64(), "row": pa.int64(), "times": pa.int32(), "whole": whole}
    n = len(columns["row"])
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) if isinstance(columns.get(c), np.ndarray) else columns.get(c, pa.nulls(n, kind)) for c, kind in types.items()], list(types))
