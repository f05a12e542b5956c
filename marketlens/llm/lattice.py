"""Language-model scores from a subword lattice.

A public subword vocabulary says which pieces exist; the corpus says how likely each is. A word can
be cut into pieces in many ways, and its probability is the sum over all of them, which a forward
recursion over the word finds in log space. Every word of the learning documents is one more piece,
which stands for that whole word only, so what the model knows grows with the corpus. Pieces start anew at every word, so a text's
probability is the product over its words and its end.

Counts come from the whole corpus. Documents are numbered into blocks, and every block asks for each
of its distinct words once. The vocabulary is cut in parts; a part adds up the counts that the blocks
state for its words, scores each word once, and answers every block for the words that it asked
about. The blocks then add up their documents. So no document-word pair becomes a row, a word that
is in every document costs one entry per block, and what is sent grows with the texts alone.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm.words import as_bytes, lower_words

#: The end of a text counts as a word; no other word is empty.
END = b""
VOCABULARY = "piece_bpe_32k.model"
#: Documents whose word numbers travel in one row.
TEXTS_PER_ROW = 500


def _pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for; a leading space marks the start of a word."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        out.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode("utf-8"))
    return out


def learn_pieces(docs: DataFrame, learns: Column, vocabulary: str) -> tuple[dict[bytes, float], float]:
    """Natural log probability of every piece, and of the end of a text under the empty piece.

    Also the log of the sum of all counts, in which each use of a word counts as a whole word too.

    Counts how the vocabulary itself cuts the words of the documents for which `learns` is true.
    Every piece gets one count more, so no text has probability 0.
    """
    with open(vocabulary, "rb") as f:
        proto = f.read()
    sent = docs.sparkSession.sparkContext.broadcast(proto)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        total = np.zeros(model.get_piece_size(), np.int64)
        texts = whole = 0
        for b in batches:
            words = Counter()
            for text in as_bytes(b.column("text")):
                words.update(lower_words(text))
                texts += 1
            whole += sum(words.values())
            cut = model.encode([w.decode("utf-8", "replace") for w in words])
            each = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(c) for c in cut])
            flat = np.fromiter((i for c in cut for i in c), np.int64, len(each))
            total += np.bincount(flat, each, len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array([*used, -1, -2], pa.int32()), "n": pa.array([*total[used], texts, whole], pa.int64())})

    # At most one row per piece of the vocabulary.
    counted = dict(docs.where(learns).select("text").mapInArrow(count, "piece int, n long")
                   .groupBy("piece").agg(F.sum("n")).collect())
    pieces = _pieces(sentencepiece.SentencePieceProcessor(model_proto=proto))
    weight = defaultdict(float, {END: counted.get(-1, 0) + 1.0})
    for i, piece in enumerate(pieces):
        weight[piece] += counted.get(i, 0) + 1.0  # a letter and its byte are the same text
    total = math.log(sum(weight.values()) + counted.get(-1, 0) + counted.get(-2, 0))
    return {p: math.log(w) - total for p, w in weight.items()}, total


def log_probability(word: bytes, pieces: dict[bytes, float], longest: int) -> float:
    """Natural log of the summed probability of all ways to cut a word into pieces."""
    if word == END:
        return pieces[END]
    text = b" " + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        ways = [forward[at] + p for at in range(max(0, end - longest), end) if (p := pieces.get(text[at:end])) is not None]
        most = max(ways)
        forward.append(most + math.log(sum(math.exp(w - most) for w in ways)) if len(ways) > 1 else most)
    return forward[-1]


PACKED = pa.schema([("block", pa.int64()), ("part", pa.int32()), *[(n, pa.binary()) for n in ("words", "places", "uses", "terms", "lengths", "learns")],
                    ("ids", pa.list_(pa.int64()))])
PACKED_DDL = ("block long, part int, words binary, places binary, uses binary, terms binary, lengths binary, learns binary, "
              "ids array<long>")
ANSWERS = pa.schema([("block", pa.int64()), *[(n, pa.binary()) for n in ("places", "seen", "lattice")], ("tokens", pa.int64()), ("distinct", pa.int64())])
ANSWERS_DDL = "block long, places binary, seen binary, lattice binary, tokens long, distinct long"


def _numbering() -> defaultdict:
    """Numbers keys from 0 in the order in which they are first looked up."""
    number = defaultdict()
    number.default_factory = number.__len__
    return number


def _packed(parts: int, flag: str):
    """Each batch to a block: rows with its texts as word numbers, and one row per vocabulary part.

    The rows of parts hold the distinct words, their numbers, and their uses in learning documents.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for turn, b in enumerate(batches):
            if not b.num_rows:
                continue
            number, learned, block = _numbering(), [], (task << 32) + turn
            for at in range(0, b.num_rows, TEXTS_PER_ROW):
                some, held = b.slice(at, TEXTS_PER_ROW), []
                for text in as_bytes(some.column("text")):
                    words = lower_words(text)
                    words.append(END)
                    held.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                terms, lengths = np.concatenate(held), np.fromiter(map(len, held), np.int32, len(held))
                learns = np.array(some.column(flag).to_pylist(), bool)
                learned.append(terms[np.repeat(learns, lengths)])
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "terms": terms.tobytes(), "lengths": lengths.tobytes(), "learns": learns.tobytes(),
                    "ids": some.column("doc_id").to_pylist()}], schema=PACKED)
            uses = np.bincount(np.concatenate(learned), minlength=len(number))
            names = np.array(list(number), dtype=object)
            part = np.fromiter((zlib.crc32(w) % parts for w in names), np.int32, len(names))
            by_part = np.argsort(part, kind="stable").astype(np.int32)
            for own in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "part": int(part[own[0]]), "words": b"\n".join(names[own]), "places": own.tobytes(),
                    "uses": uses[own].tobytes()}], schema=PACKED)
    return pack


def score_corpus(docs: DataFrame, learns: Column, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    `learns` says which documents the model learns from; it scores all of them. score is the log10
    probability of the lower-cased words and the end under the lattice; base_score is that of a
    word unigram model with add-one smoothing. n_known counts tokens that the learning documents
    have, train_tokens is the number of theirs. NULL and empty texts consist of their end alone.
    Repeated rows are scored each. Without learning documents every piece is equally likely.

    `vocabulary` is the path of a sentencepiece model on the driver, by default the 32,000 pieces
    in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("_learns"))
    pieces, total = learn_pieces(narrow, F.col("_learns"), vocabulary)
    sent = docs.sparkSession.sparkContext.broadcast((pieces, max(map(len, pieces))))
    parts = max(32, -(-narrow.count() // 8_000))

    def count_and_score(group: pa.Table) -> pa.Table:
        known, longest = sent.value
        number, asked = _numbering(), []
        for block, words, places, uses in zip(*(group.column(c) for c in ("block", "words", "places", "uses"))):
            here = np.fromiter(map(number.__getitem__, words.as_py().split(b"\n")), np.int64)
            asked.append((block.as_py(), places.as_py(), here, np.frombuffer(uses.as_py(), np.int64)))
        seen = np.zeros(len(number), np.int64)
        for _, _, here, uses in asked:
            seen[here] += uses  # a block names each word once
        cut = np.fromiter((log_probability(w, known, longest) for w in number), float, len(number))
        whole = np.log(seen, where=seen > 0, out=np.full(len(seen), -np.inf)) - total
        lattice = np.logaddexp(cut, whole) / math.log(10)
        return pa.Table.from_pylist([{
            "block": block, "places": places, "seen": seen[here].tobytes(), "lattice": lattice[here].tobytes(),
            "tokens": 0 if k else int(seen.sum()), "distinct": 0 if k else int((seen > 0).sum())}
            for k, (block, places, here, _) in enumerate(asked)], schema=ANSWERS)

    packed = workspace.stage(narrow.mapInArrow(_packed(parts, "_learns"), PACKED_DDL))
    answers = workspace.stage(packed.where("part is not null").select("part", "block", "words", "places", "uses")
                              .groupBy("part").applyInArrow(count_and_score, ANSWERS_DDL))
    tokens, distinct = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = tokens or 0, distinct or 0
    mass = math.log10(tokens + distinct + 1)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        size = sum(len(p.as_py()) for p in answers.column("places")) // 4  # every word is answered once
        seen, lattice = np.zeros(size, np.int64), np.zeros(size)
        for row in answers.to_pylist():
            places = np.frombuffer(row["places"], np.int32)
            seen[places], lattice[places] = np.frombuffer(row["seen"], np.int64), np.frombuffer(row["lattice"])
        values, out = (seen > 0, np.log10(seen + 1), lattice), []
        for text in (t for b in texts.to_batches(1) for t in b.to_pylist()):
            terms, lengths = (np.frombuffer(text[c], np.int32) for c in ("terms", "lengths"))
            doc = np.repeat(np.arange(len(lengths)), lengths)
            known, base, score = (np.bincount(doc, v[terms], len(lengths)) for v in values)
            out.append(pa.Table.from_pydict({
                "doc_id": pa.array(text["ids"], pa.int64()), "held_out": pa.array(~np.frombuffer(text["learns"], bool)),
                "n_tokens": pa.array(lengths.astype(np.int64)), "n_known": pa.array(known.astype(np.int64)),
                "train_tokens": pa.array([tokens] * len(lengths), pa.int64()), "base_score": pa.array(base - lengths * mass),
                "score": pa.array(score)}))
        return pa.concat_tables(out)

    texts = packed.where("part is null").select("block", "terms", "lengths", "learns", "ids")
    return texts.groupBy("block").cogroup(answers.select("block", "places", "seen", "lattice").groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
