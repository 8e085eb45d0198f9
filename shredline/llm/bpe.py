"""BPE encoding and decoding with a lexicon of the corpus's frequent words.

White space never lies inside a token, so a text's ids are those of its words in turn. The
words that are frequent in the corpus are encoded once and compiled, with their ids as
output, into a minimal acyclic transducer (see ``transducer``). Tasks map that file into
memory and look up all distinct words of a batch together. Only unseen words go through
the exact merge procedure.

The tokenizer is given as a JSON file in the format of the ``tokenizers`` library: BPE with
word ends, without a decoder of its own. Ids and decoded text equal the library's.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shredline.llm.transducer import compile_words, find_words

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words in the lexicon at most; its file has about 15 MB then.
LEXICON_WORDS = 1 << 18
#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1 << 17
#: Documents whose words are looked up together.
TOGETHER = 512
#: Words that are merged, or looked up, at a time.
SLICE = 1 << 13
NO_MERGE = 1 << 40
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
#: Control characters that ``str.split`` takes for white space and tokenizers do not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


#: What a character below U+0250 is for splitting words into pieces. All others are hard, and
#: so is the apostrophe, which may begin a contraction.
SPACE, LETTER, DIGIT, SIGN, HARD = range(5)
CHAR_KIND = np.array([{"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x250)] + [HARD])
CHAR_KIND[32], CHAR_KIND[39] = SPACE, HARD


class Bpe:
    """The vocabulary and the exact merge procedure, for many words at once."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = spec["model"]["vocab"]
        end = spec["model"].get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        left, right, made = (np.array([vocabulary[t] for t in ts], np.int64)
                             for ts in (*zip(*merges), [a + b for a, b in merges]))
        order = np.argsort((left << 32) + right)
        self.pairs, self.ranks, self.made = ((left << 32) + right)[order], order, made
        # ids of single characters, inside a word and at its end
        single = [t for t in vocabulary if len(t) == 1]
        self.inside, self.last = (np.zeros(max(map(ord, single)) + 1, np.int64) for _ in range(2))
        for t in single:
            self.inside[ord(t)], self.last[ord(t)] = vocabulary[t], vocabulary[t + end]
        # the character that stands for each byte in the vocabulary
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
        self.byte_name = np.zeros(256, np.int64)
        self.byte_name[shown] = shown
        self.byte_name[[b for b in range(256) if b not in shown]] = 256 + np.arange(256 - len(shown))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        names = vocabulary | self.special
        self.token = np.full(max(names.values()) + 1, "", object)
        for name, i in names.items():
            self.token[i] = name

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_MERGE)

    def _merge(self, ids: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges neighbours in every piece, in each step the pair of the lowest rank."""
        rank = np.full(len(ids), NO_MERGE)
        rank[:-1] = np.where(piece[1:] == piece[:-1], self._rank(ids[:-1], ids[1:]), NO_MERGE)
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            at = np.flatnonzero((rank == best) & (rank < NO_MERGE))
            if not len(at):
                break
            # in a run like "aaa" the pairs overlap: every other one counts, from the left
            fresh = np.concatenate([[True], np.diff(at) > 1])
            at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, piece, rank = ids[keep], piece[keep], rank[keep]
            at = at - np.arange(len(at))
            for p in (at, at[at > 0] - 1):
                after = np.minimum(p + 1, len(ids) - 1)
                rank[p] = np.where((after > p) & (piece[after] == piece[p]), self._rank(ids[p], ids[after]), NO_MERGE)
        return ids, piece

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space or special tokens, one after the other, and how
        many each word has."""
        # in slices whose working arrays stay small
        parts = [self._encode_slice(words[i:i + SLICE]) for i in range(0, len(words), SLICE)]
        none = np.empty(0, np.int64)
        return np.concatenate([none, *(ids for ids, _ in parts)]), np.concatenate([none, *(counts for _, counts in parts)])

    def _encode_slice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chars = np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32)
        kind = CHAR_KIND[np.minimum(chars, len(CHAR_KIND) - 1)]
        word = np.cumsum(chars == 32)
        hard = np.zeros(len(words), bool)
        hard[word[kind == HARD]] = True
        easy = (kind != SPACE) & ~hard[word] if len(words) else np.zeros(0, bool)
        chars, kind, word = chars[easy], kind[easy], word[easy]
        # a run of letters, a single digit and a run of other signs are pieces
        cut = np.concatenate([[True], (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)])[:len(chars)]
        size = 1 + (chars >= 128)
        lead = np.cumsum(size) - size
        data = np.repeat(np.where(chars < 128, chars, 0xC0 | chars >> 6), size)
        data[lead[chars >= 128] + 1] = 0x80 | chars[chars >= 128] & 63
        piece, word_of = np.repeat(np.cumsum(cut), size), word[cut]
        names = self.byte_name[data]
        if hard.any():
            # contractions and rare scripts: the library knows their rules
            where = np.flatnonzero(hard)
            text = " ".join([words[i] for i in where])  # normal form and lower case already
            found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            spaces = np.cumsum(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
            word_of = np.concatenate([word_of, where[spaces[[at for _, (at, _) in found]]]])
            names = np.concatenate([names, np.frombuffer("".join([p for p, _ in found]).encode("utf-32-le"), np.uint32)])
            lengths = [len(p) for p, _ in found]
            piece = np.concatenate([piece, np.repeat(np.arange(len(found)) + cut.sum() + 1, lengths)])
        ends = np.append(piece[1:] != piece[:-1], True)[:len(piece)]
        ids, piece = self._merge(np.where(ends, self.last[names], self.inside[names]), piece)
        word = word_of[piece - 1]
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))

    def split(self, text: str) -> list[str]:
        """A text's words in lower case, special tokens as words of their own."""
        if self.special_pattern.search(text):
            words, at = [], 0
            for m in self.special_pattern.finditer(text):
                words += [*plain_words(text[at:m.start()]), m[0]]
                at = m.end()
            return words + plain_words(text[at:])
        return plain_words(text)


def plain_words(text: str) -> list[str]:
    # lower() writes a final sigma by its place in the word; tokenizers go by the character
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return [w for w in WHITE_SPACE.split(text) if w] if NOT_SPACE.search(text) else text.split()


@lru_cache(2)
def _bpe(definition: str) -> Bpe:
    return Bpe(definition)


@lru_cache(2)
def _mapped(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lexicon file, mapped into memory: automaton, where each word's ids begin, ids."""
    data = np.load(SparkFiles.get(name), mmap_mode="r")
    arcs, words = int(data[0]), int(data[1])
    return data[2:2 + 4 * arcs].reshape(4, arcs), data[2 + 4 * arcs:3 + 4 * arcs + words], data[3 + 4 * arcs + words:]


def word_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Columns word, n: how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, counts = _bpe(definition), Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(bpe.split(text.as_py() or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, definition: str, size: int = LEXICON_WORDS) -> str:
    """Compiles the ``size`` most frequent words of ``docs`` with their ids and hands the
    file to every executor, later ones included. Answers its name there."""
    bound_batches(docs.sparkSession)
    bpe = _bpe(definition)
    rows = word_counts(docs, definition).where("n > 1").orderBy(F.desc("n"), "word").limit(size).select("word").toArrow()
    words = sorted(w.encode() for w in rows["word"].to_pylist() if w not in bpe.special)
    automaton = compile_words(words)
    flat, counts = bpe.encode_words([w.decode() for w in words])
    starts = np.concatenate([[0], np.cumsum(counts)])
    name = f"words-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, np.concatenate([[automaton.shape[1], len(words)], automaton.ravel(), starts, flat]).astype(np.int64))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_batch(texts: pa.Array, definition: str, lexicon: str) -> pa.Array:
    """The token ids of every text. Null: as empty, no ids."""
    bpe, (automaton, begins, outputs) = _bpe(definition), _mapped(lexicon)
    done = []
    for part in range(0, len(texts), TOGETHER):
        number: dict[str, int] = defaultdict(lambda: len(number))
        docs = [np.array(list(map(number.__getitem__, bpe.split(t.as_py() or ""))), np.int64) for t in texts[part:part + TOGETHER]]
        words = list(number)
        raw = np.frombuffer("".join(words).encode(), np.uint8)
        # a word begins at the lead byte of its first character
        lead = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        edges = lead[np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])]
        known = np.concatenate([np.empty(0, np.int64), *(
            find_words(automaton, raw, edges[i:-1][:SLICE], edges[i + 1:][:SLICE]) for i in range(0, len(words), SLICE))])
        unseen = np.flatnonzero(known < 0)
        special = [i for i in unseen if words[i] in bpe.special]
        unseen = unseen[~np.isin(unseen, special)]
        rare, rare_counts = bpe.encode_words([words[i] for i in unseen])
        # ids of the distinct words: those of the lexicon, the unseen ones, special tokens
        pool = np.concatenate([outputs, rare, [bpe.special[words[i]] for i in special]]).astype(np.int32)
        start, count = begins[known], begins[known + 1] - begins[known]
        start[unseen], count[unseen] = len(outputs) + np.cumsum(rare_counts) - rare_counts, rare_counts
        start[special], count[special] = len(pool) - len(special) + np.arange(len(special)), 1
        order = np.concatenate([np.empty(0, np.int64), *docs])
        lengths = count[order]
        upto = np.cumsum(lengths)
        ids = pool[np.repeat(start[order] - upto + lengths, lengths) + np.arange(int(lengths.sum()))]
        offsets = np.concatenate([[0], upto])[np.concatenate([[0], np.cumsum([len(d) for d in docs])])]
        done.append(pa.ListArray.from_arrays(offsets.astype(np.int32), ids))
    return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))


def decode_one(ids: pa.ListScalar, definition: str) -> str:
    """The text of one list of token ids, special tokens included. Null: empty."""
    return " ".join(_bpe(definition).token[ids.values.to_numpy()].tolist()) if ids.is_valid else ""


def encode(text, definition: str, lexicon: str):
    """Column: the token ids of a text column. Null: as empty, no ids."""

    def run(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, definition, lexicon)

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids, definition: str):
    """Column: the text of a column of token ids, special tokens included. Null: empty."""

    def run(lists: pa.Array) -> pa.Array:
        return pa.array([decode_one(x, definition) for x in lists], pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip_digests(text, definition: str, lexicon: str):
    """Column: a text encoded and decoded again, as a struct of ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). One pass: the ids never leave the task, and are made once."""

    def run(texts: pa.Array) -> pa.Array:
        lists = encode_batch(texts, definition, lexicon)
        return pa.StructArray.from_arrays([
            pa.array([len(x) for x in lists], pa.int64()),
            pa.array([sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in lists], pa.string()),
            pa.array([sha256(decode_one(x, definition).encode()).hexdigest() for x in lists], pa.string()),
        ], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def bound_batches(spark: SparkSession) -> None:
    """Hands rows to Python in batches of ``BATCH_BYTES`` from now on, unless the session has a
    bound of its own. Spark's usual batch, ten thousand rows, can fill an executor with texts."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def tokenize_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the column ids (replaced if there is one). ``tokenizer`` is the JSON file's path."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    return docs.withColumn("ids", encode(F.col("text"), definition, build_lexicon(docs, definition)))


def encoding_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """For every document: its number of tokens, and digests of the ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", round_trip_digests(F.col("text"), definition, build_lexicon(docs, definition)).alias("r")).select("doc_id", "r.*")
