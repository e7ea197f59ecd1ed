"""Score texts with a hierarchical Pitman-Yor model of their words.

Words are drawn from restaurants of the Chinese restaurant process. The word
before a word has a restaurant of its own. Its tables are customers of a
restaurant that only knows the text's language and how the word before ended
(with a sentence mark, another mark or none); that one's tables are customers of
the language's, whose tables are those of one restaurant for all texts. So rare
contexts lean on what their parents know. Gibbs sweeps seat all customers anew; a
text's score uses the predictive probabilities averaged over the later sweeps.

Preceding words are hashed into ``CONTEXTS`` restaurants in all, shared out evenly
over languages and endings, so the restaurants' totals stay small enough to send
to every task. Frequent words hardly notice the rare ones in theirs.

A word's tables in all restaurants depend on other words only through these
totals. Texts are therefore cut into buckets of words. Spark sweeps every bucket on
its own and sums the totals between sweeps. A sweep's random numbers follow from
bucket and sweep, so later jobs repeat earlier sweeps instead of storing seats.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.text import map_batches, word_hashes
from vellum.session import new_run_dir

SLICE_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
CONTEXTS = 1 << 16
ENDINGS = 3
SWEEPS, BURN_IN = 4, 1
ONE_BY_ONE = 32
END = np.uint64(0x9E3779B97F4A7C15)

# How a word ends, by its last byte: 1 for a sentence mark, 2 for another mark.
ENDING = np.zeros(256, np.int64)
ENDING[np.frombuffer(b".!?", np.uint8)] = 1
ENDING[np.frombuffer(b",;:)]", np.uint8)] = 2
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Unknown tokens, base score and score of a document's words in one bucket, as they travel.
SUMS = np.uint32, np.float64, np.float32
PARTS = ("slice long, words binary, contexts_per_word binary, contexts binary, tokens_per_context binary, tokens binary,"
         " doc_ids array<long>, held_out array<boolean>, lengths array<long>")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later jobs read only what they need."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokens_of(text: bytes | None, language: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and its end, and the number of each one's context."""
    text = text.lower() if text else b""
    words = np.append(word_hashes(text.split()), END)
    raw = np.frombuffer(text, np.uint8)
    space = SPACE[raw]
    last = raw[~space & np.append(space[1:], True)] if len(raw) else raw
    before = np.append(END, words[:-1]) % np.uint64(classes)
    return words, (np.append(1, ENDING[last]) + ENDINGS * language) * classes + before.astype(np.int64)


@dataclass
class Totals:
    """Customers and tables of every restaurant after a sweep."""

    customers: np.ndarray
    tables: np.ndarray


@dataclass
class Model:
    """What all buckets share: restaurants, known words, discounts by level, and totals by sweep.

    Restaurants are numbered level by level: preceding words, endings, languages, all texts.
    """

    classes: int
    languages: int
    words: int = 0
    discounts: list[float] = field(default_factory=lambda: [0.5] * 4)
    strength: float = 1.0
    sweeps: list[Totals] = field(default_factory=list)

    def starts(self) -> list[int]:
        """The first restaurant of every level, and their number."""
        endings = self.languages * ENDINGS
        return np.cumsum([0, endings * self.classes, endings, self.languages, 1]).tolist()


class Bucket:
    """The seats of a bucket's words: items (a word in a restaurant) on four levels."""

    def __init__(self, number: int, word: np.ndarray, context: np.ndarray, counts: np.ndarray, model: Model):
        starts = model.starts()
        self.number, self.word = number, word
        self.place, self.parent = [context], []
        word_of, restaurant = word, context
        for level, share in enumerate((model.classes, ENDINGS, model.languages), 1):
            restaurant = restaurant // share
            new = np.append(True, (np.diff(word_of) > 0) | (np.diff(restaurant) != 0))[:len(word_of)]
            self.parent.append(np.cumsum(new) - 1)
            word_of, restaurant = word_of[new], restaurant[new]
            self.place.append(restaurant + starts[level])
        self.customers, self.tables = [counts.astype(np.int64)], [np.minimum(counts, 1).astype(np.int64)]
        for level in range(1, 4):
            self.customers.append(self.sent_up(level))
            self.tables.append(np.minimum(self.customers[-1], 1))

    def sent_up(self, level: int) -> np.ndarray:
        """The customers that a level has from the tables below it."""
        return np.bincount(self.parent[level - 1], self.tables[level - 1], len(self.place[level])).astype(np.int64)

    def predictive(self, model: Model, totals: Totals) -> list[np.ndarray]:
        """The probability of every item, by level."""
        above, found = np.full(len(self.place[3]), 1 / (model.words + 1)), []
        for level in (3, 2, 1, 0):
            place, discount = self.place[level], model.discounts[level]
            above = above if level == 3 else found[-1][self.parent[level]]
            found.append((self.customers[level] - discount * self.tables[level]
                          + (model.strength + discount * totals.tables[place]) * above)
                         / (model.strength + totals.customers[place]))
        return found[::-1]

    def sweep(self, model: Model, number: int) -> None:
        """Seat every word's customers anew, given the totals after the last sweep."""
        random, totals = np.random.default_rng([self.number, number]), model.sweeps[number]
        chances = self.predictive(model, totals)
        for level, discount in enumerate(model.discounts):
            if level:
                self.customers[level] = self.sent_up(level)
            above = chances[level + 1][self.parent[level]] if level < 3 else 1 / (model.words + 1)
            weight = (model.strength + discount * totals.tables[self.place[level]]) * above
            self.tables[level] = seat(self.customers[level], weight, discount, random)

    def run(self, model: Model):
        """Repeat all sweeps whose totals are known; yields after each that follows the burn-in."""
        for number in range(len(model.sweeps)):
            if number > BURN_IN:
                yield self.predictive(model, model.sweeps[number])[0]
            if number < SWEEPS:
                self.sweep(model, number)


    def totals(self, size: int) -> np.ndarray:
        """This bucket's customers and tables in each of ``size`` restaurants."""
        return np.array([sum(np.bincount(place, values, size) for place, values in zip(self.place, seats))
                         for seats in (self.customers, self.tables)], np.int64)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that each word's customers take, one customer after the other.

    A customer opens a new table with a chance in proportion to ``weight``, and
    joins others in proportion to their number less ``discount`` per table.
    After the first ``ONE_BY_ONE``, a quarter as many as are seated follow at
    a time with the same chance.
    """
    tables, left, seated = np.minimum(customers, 1), np.flatnonzero(customers > 1), 1
    while len(left):
        group = np.minimum(max(1, seated // 4) if seated >= ONE_BY_ONE else 1, customers[left] - seated)
        chance = weight[left] / (weight[left] + seated - discount * tables[left])
        tables[left] += random.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 4) if seated >= ONE_BY_ONE else 1
        left = left[customers[left] > seated]
    return tables


def blob(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def encode(documents: DataFrame, languages: dict[str | None, int], classes: int, buckets: int) -> DataFrame:
    """Every slice of documents as sorted words, their contexts and the tokens in them, cut into buckets of words.

    A token is twice its document's place in the slice, plus one if the document is held
    out. The documents themselves go with the first bucket.
    """
    borders = np.array([i * ((1 << 64) // buckets) for i in range(1, buckets)], np.uint64)

    def run(batch):
        found = [tokens_of(text.as_py(), languages[language], classes)
                 for text, language in zip(batch["text"], batch["language"].to_pylist())]
        lengths, held_out = np.array([len(x) for x, _ in found]), batch["held_out"].to_numpy(zero_copy_only=False)
        words, index = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        pair = index.astype(np.int64) << 32 | np.concatenate([x for _, x in found])
        order = np.argsort(pair, kind="stable")
        pair, token = pair[order], np.repeat(2 * np.arange(len(found)) + held_out, lengths)[order]
        token = token.astype(np.uint16 if len(found) < 1 << 15 else np.uint32)
        first = np.flatnonzero(np.append(True, np.diff(pair) != 0))
        pair, sizes = pair[first], np.diff(np.append(first, len(token)))
        out = {name: [] for name in ("bucket", "slice", "words", "contexts_per_word", "contexts", "tokens_per_context",
                                     "tokens", "doc_ids", "held_out", "lengths")}
        word_edges = [0, *np.searchsorted(words, borders).tolist(), len(words)]
        pair_edges = np.searchsorted(pair >> 32, word_edges)
        token_edges = np.append(first, len(token))[pair_edges]
        for bucket in range(buckets):
            (a, b), (c, d), (e, f) = (edges[bucket:bucket + 2] for edges in (word_edges, pair_edges, token_edges))
            if a < b or not bucket:
                about = batch["doc_id"].to_pylist(), held_out.tolist(), lengths.tolist()
                for column, value in zip(out.values(), (
                        bucket, batch["row"][0].as_py(), blob(words[a:b]),
                        blob(np.bincount((pair[c:d] >> 32) - a, minlength=b - a).astype(np.uint32)),
                        blob((pair[c:d] & 0xFFFFFFFF).astype(np.uint32)), blob(sizes[c:d].astype(np.uint32)), blob(token[e:f]),
                        *(about if not bucket else (None,) * 3))):
                    column.append(value)
        return out

    return map_batches(documents, run, "bucket int, " + PARTS, SLICE_BYTES)


@dataclass
class Parts:
    """A bucket's slices together: its different words and contexts, and where each slice's lie among them."""

    words: np.ndarray  # of every different (word, context): the word's place in the bucket
    contexts: np.ndarray
    counts: np.ndarray  # tokens learned from
    member: np.ndarray  # of every (word, context) of a slice: its place above
    sizes: np.ndarray
    tokens: list[np.ndarray]

    @staticmethod
    def of(parts: list[dict]) -> Parts:
        read = lambda name, kind: np.concatenate([np.frombuffer(part[name], kind) for part in parts])
        _, word = np.unique(read("words", np.uint64), return_inverse=True)
        pair = np.repeat(word.astype(np.int64), read("contexts_per_word", np.uint32)) << 32 | read("contexts", np.uint32)
        pairs, member = np.unique(pair, return_inverse=True)
        member = member.astype(np.int32)
        sizes, tokens = read("tokens_per_context", np.uint32).astype(np.int64), []
        for part in parts:
            count = int(np.frombuffer(part["tokens_per_context"], np.uint32).sum())
            tokens.append(np.frombuffer(part["tokens"], np.uint32 if len(part["tokens"]) > 2 * count else np.uint16))
        learned = np.concatenate(tokens) & 1 == 0
        counts = np.bincount(np.repeat(member, sizes)[learned], minlength=len(pairs))
        return Parts(pairs >> 32, pairs & 0xFFFFFFFF, counts, member, sizes, tokens)


def learn(words: DataFrame, model: Model) -> int:
    """Count the training tokens, and sum the restaurants' totals over all buckets after each sweep."""

    def buckets(batch):
        for number, parts in zip(batch["bucket"].to_pylist(), batch["parts"]):
            joined = Parts.of(parts.as_py())
            yield joined, Bucket(number, joined.words, joined.contexts, joined.counts, model)

    def first(batch):
        out = {name: [] for name in ("tokens", "words", "once", "twice")}
        for joined, bucket in buckets(batch):
            out["tokens"].append(int(joined.counts.sum()))
            out["words"].append(int((bucket.customers[3] > 0).sum()))
            for name, number in (("once", 1), ("twice", 2)):
                out[name].append([int((customers == number).sum()) for customers in bucket.customers])
        return out

    counted = map_batches(words, first, "tokens long, words long, once array<long>, twice array<long>")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    sums = counted.agg(total("tokens").alias("tokens"), total("words").alias("words"), *[
        total(F.get(name, F.lit(level))).alias(f"{name}{level}") for name in ("once", "twice") for level in range(4)]).first()
    model.words = sums["words"]
    model.discounts = [(sums[f"once{level}"] + 1) / (sums[f"once{level}"] + 2 * sums[f"twice{level}"] + 2) for level in range(4)]
    size = model.starts()[-1]

    def sweep(batch):
        totals = np.zeros((2, size), np.int64)
        for _, bucket in buckets(batch):
            for _ in bucket.run(model):
                pass
            totals += bucket.totals(size)
        used = np.flatnonzero(totals[0])
        return {"place": used, "customers": totals[0][used], "tables": totals[1][used]}

    for _ in range(SWEEPS + 1):
        totals = Totals(np.zeros(size, np.float32), np.zeros(size, np.float32))
        found = map_batches(words, sweep, "place int, customers long, tables long").groupBy("place").agg(
            F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toArrow()
        place = found["place"].to_numpy()
        totals.customers[place], totals.tables[place] = found["customers"].to_numpy(), found["tables"].to_numpy()
        model.sweeps.append(totals)
    return sums["tokens"]


def score_texts(documents: DataFrame, language_column: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``documents`` has ``doc_id``, ``text``, ``held_out`` (true: not learned from;
    null counts as false) and a language, which may be null. Tokens are
    lower-cased words and one end per text; a null or empty text is its end
    alone. ``score`` is the model's log10 probability of the text and
    ``base_score`` that of a unigram model with one added to every count; both
    treat all unknown words as one word. Rows with equal ids are scored each.
    """
    columns = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col(language_column).cast("string").alias("language"))
    seen = columns.groupBy("language").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    languages = {row.language: i for i, row in enumerate(sorted(seen, key=lambda row: (row.language is None, row.language or "")))}
    model = Model(max(1, CONTEXTS // (ENDINGS * max(1, len(languages)))), max(1, len(languages)))
    buckets = sum(row.size or 0 for row in seen) // BUCKET_BYTES + 1
    parts = encode(columns, languages, model.classes, buckets)
    words = stored(parts.groupBy("bucket").agg(F.collect_list(F.struct(*parts.columns[1:])).alias("parts")), "words")
    train_tokens = learn(words, model)

    def rate(batch):
        """Per slice the documents with words in these buckets, their unknown tokens and what the words add to both scores."""
        found, documents = {}, {}
        out = {name: [] for name in ("slice", "docs", "unknown", "base", "score", "doc_ids", "held_out", "lengths")}
        for number, row in zip(batch["bucket"].to_pylist(), batch["parts"]):
            parts = row.as_py()
            joined = Parts.of(parts)
            score = np.log10(sum(Bucket(number, joined.words, joined.contexts, joined.counts, model).run(model))
                             / (SWEEPS - BURN_IN))
            known = np.bincount(joined.words, joined.counts)[joined.words] if len(joined.words) else score
            base = np.log10((known + 1) / (train_tokens + model.words + 1))
            place, end = np.repeat(joined.member, joined.sizes), 0
            for part, tokens in zip(parts, joined.tokens):
                start, end = end, end + len(tokens)
                docs, doc = np.unique(tokens >> 1, return_inverse=True)
                found.setdefault(part["slice"], []).append([docs.astype(np.uint32)] + [
                    np.bincount(doc, values[place[start:end]], len(docs)) for values in (known == 0, base, score)])
                if part["doc_ids"] is not None:
                    documents[part["slice"]] = part["doc_ids"], part["held_out"], part["lengths"]
        for number, answers in found.items():
            every, *sums = map(np.concatenate, zip(*answers))
            docs, doc = np.unique(every, return_inverse=True)
            for column, value in zip(out.values(), (
                    number, blob(docs), *[blob(np.bincount(doc, x, len(docs)).astype(kind)) for x, kind in zip(sums, SUMS)],
                    *documents.get(number, (None,) * 3))):
                column.append(value)
        return out

    def add_up(batch):
        out = {name: [] for name in ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")}
        for answers in batch["answers"].to_pylist():
            about = next(answer for answer in answers if answer["doc_ids"] is not None)
            sums = np.zeros((3, len(about["doc_ids"])))
            for answer in answers:
                docs = np.frombuffer(answer["docs"], np.uint32)
                for total, name, kind in zip(sums, ("unknown", "base", "score"), SUMS):
                    total[docs] += np.frombuffer(answer[name], kind)
            for column, values in zip(out.values(), (about["doc_ids"], about["held_out"], about["lengths"],
                                                     np.array(about["lengths"]) - sums[0].astype(np.int64), [train_tokens] * len(sums[0]), sums[1], sums[2])):
                column.extend(values)
        return out

    rated = map_batches(words, rate, "slice long, docs binary, unknown binary, base binary, score binary,"
                        " doc_ids array<long>, held_out array<boolean>, lengths array<long>")
    answers = rated.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct(*rated.columns[1:]))).alias("answers"))
    return map_batches(answers.select("answers"), add_up, "doc_id long, held_out boolean, n_tokens long, n_known long,"
                       " train_tokens long, base_score double, score double")
