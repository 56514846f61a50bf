"""Exact and near-duplicate passage removal using seed-chain-align.

1. `seeding` finds exact matches between each document and earlier text, whose document is called the *source*.
2. Each document is joined with an excerpt of each source around their matches. Self-matches need no excerpt, since
   the full text is already available.
3. The matches with each source are chained, and every chain is aligned word by word. Matches that no passage covers
   get a local search, to catch passages whose edits are clustered or near either end. `screening` first filters out
   the cases where neither step can produce a passage.
4. If an alignment reaches the excerpt boundary, the document is realigned against the full source.

Words are split on ASCII whitespace, and A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, groupby, islice
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import PackedTexts, segment_ids
from flightstar.llm.chaining import (
    Alignment,
    ExcerptTruncation,
    ExcerptTooShortError,
    WordHashes,
    align_chain,
    find_alignments_around,
    find_chains,
)
from flightstar.llm.frames import (
    add_arrow_columns,
    deduplicate_by_doc_id,
    unique_column_name,
    write_and_release_shuffle,
    store_with_cleanup,
    text_bytes,
    to_valid_utf8,
)
from flightstar.llm.hashing import split_words
from flightstar.llm.screening import TextPairs, ScreenedMatches, screen
from flightstar.llm.seeding import guaranteed_seed_length, find_matches
from flightstar.llm.spans import REMOVAL_SCHEMA, build_removal_columns
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all

MIN_WORDS = 50
MIN_IDENTITY = 0.8
# Words of source context on either side of the matches in the initial excerpt. Does not affect results.
MARGIN_WORDS = 64


class Passage(NamedTuple):
    """A byte span of a document that duplicates a span of its source, with its word and edit counts."""

    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    n_words: int
    edits: int


_PASSAGES_SCHEMA = (
    f"passages array<struct<{', '.join(f'{name}: long' for name in Passage._fields)}>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in Passage._fields])
)
_UNFINISHED_SCHEMA = "unfinished array<struct<source_id: long, matches: array<int>>>"
_UNFINISHED_ARROW_TYPE = pa.list_(
    pa.struct([("source_id", pa.int64()), ("matches", pa.list_(pa.int32()))])
)


class _PassageCriteria(NamedTuple):
    min_words: int
    min_identity: float
    seed_words: int

    @property
    def max_edits(self) -> int:
        """The maximum edit count of a minimum-length passage, reached when every edit is a source-only word."""
        return int(self.min_words / self.min_identity + 1e-9) - self.min_words

    def admits(
        self,
        count_retained: _RetainedWordCounter,
        self_offset: float,
        alignment: Alignment,
    ) -> bool:
        """Return whether an alignment qualifies as a passage.

        `self_offset` is the word offset of the source within the text for a self-match, and infinity otherwise.
        """
        start, end, source_start, source_end, edits = alignment
        max_length = max(end - start, source_end - source_start)
        if (
            end - start < self.min_words
            or (max_length - edits) / max_length < self.min_identity
        ):
            return False
        if self_offset == inf or self_offset + source_end <= start or not edits:
            return True
        # Edits accumulate when a passage overlaps its source, so it must also resemble the source's retained part.
        return (
            count_retained(self_offset + source_start, start, end) / (end - start)
            >= self.min_identity
        )


class _RetainedWordCounter:
    """Counts the words in `words[start:end]` that also occur in `words[source_start:start]`.

    Alignments around a match share a few start offsets, so the running counts for the most recent ones are cached.
    """

    def __init__(self, words: WordHashes) -> None:
        self.words = words
        self.begun = lru_cache(64)(
            lambda source_start, start: (set(words[source_start:start]), [0])
        )

    def __call__(self, source_start: int, start: int, end: int) -> int:
        retained_words, counts = self.begun(source_start, start)
        if len(counts) <= end - start:
            uncounted = self.words[start + len(counts) - 1 : end]
            counts += accumulate(
                map(retained_words.__contains__, uncounted), initial=counts.pop()
            )
        return counts[end - start]


class _WordList(NamedTuple):
    hashes: memoryview
    starts: memoryview
    ends: memoryview
    offset: int

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Convert a word range to byte offsets within the text."""
        return self.starts[start] - self.offset, self.ends[end - 1] - self.offset


class _WordLists:
    """The word lists of a text column, indexed by row."""

    def __init__(self, column: pa.Array) -> None:
        texts = PackedTexts.of(column)
        self.offsets = texts.bounds
        self.starts, self.ends, self.hashes, self.bounds = split_words(texts)

    def __getitem__(self, text: int) -> _WordList:
        word_slice = slice(self.bounds[text], self.bounds[text + 1])
        offset = self.offsets[text]
        return _WordList(
            *map(
                memoryview,
                (
                    self.hashes[word_slice],
                    self.starts[word_slice],
                    self.ends[word_slice],
                ),
            ),
            int(offset),
        )

    def ranges(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given texts in the flat word arrays."""
        return self.bounds[texts], self.bounds[texts + 1]


class _Excerpt(NamedTuple):
    source_id: int
    excerpt_word: int
    excerpt_start: int
    goes_on: bool
    words: _WordList


def remove_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_identity: float = MIN_IDENTITY,
    seed_words: int | None = None,
) -> DataFrame:
    """Remove passages of `min_words` or more words that duplicate earlier text, keeping the first occurrence.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. At most `1 - min_identity` of a passage's
    words may be edited. Returns the documents with their `passages` (see `Passage`), `n_bytes`, `n_removed`, the
    maximal `removed` spans, the `kept` bytes and `kept_text`, replacing any existing columns with those names.

    The default seed length guarantees a seed in every passage (4 words for `min_words=50` and `min_identity=0.8`).
    A larger `seed_words` can miss passages.

    Nothing is removed from null, empty or short texts. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the greatest text. Empty input returns no rows.
    """
    if not 0 < min_identity <= 1:
        raise ValueError("min_identity must be above 0 and at most 1")
    if seed_words is None:
        seed_words = guaranteed_seed_length(min_words, min_identity)
    elif min_words < 4 * seed_words:
        raise ValueError("min_words must be at least four times seed_words")
    rule = _PassageCriteria(min_words, min_identity, seed_words)
    spark = docs.sparkSession
    texts = _deduplicate_texts(docs)
    corpus_bytes = _total_text_bytes(docs)

    def fetch_excerpts() -> DataFrame:
        compute_matches = partial(
            find_matches, docs, seed_words, min_words, min_identity, MARGIN_WORDS
        )
        return _extract_excerpts(texts, store_with_cleanup(spark, compute_matches))

    aligned = store_with_cleanup(
        spark,
        lambda: _align_in_waves(
            rule, texts, store_with_cleanup(spark, fetch_excerpts), corpus_bytes
        ),
    )
    full_sources = _group_by_document(
        store_with_cleanup(spark, lambda: _load_full_sources(docs, aligned))
    )
    work_column = unique_column_name(docs, "work")
    partial_results = aligned.join(full_sources, "doc_id", "left").select(
        "doc_id", F.struct("excerpts", "passages").alias(work_column)
    )
    joined = deduplicate_by_doc_id(docs).join(partial_results, "doc_id", "left")
    packed = joined.withColumn(
        work_column,
        F.struct(to_valid_utf8().alias("text"), "doc_id", f"{work_column}.*"),
    )
    return add_arrow_columns(
        packed,
        work_column,
        f"{_PASSAGES_SCHEMA}, {REMOVAL_SCHEMA}",
        lambda: partial(_finish_and_remove_passages, rule),
    ).drop(work_column)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs.select("doc_id", text_bytes().alias("text")))


def _extract_excerpts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the source excerpt and matches for each pair. A null `excerpt_end` means the end of the source.

    Self-matches get an empty excerpt, since the document's own text is already available.
    """
    sources = texts.withColumnRenamed("doc_id", "source_id")
    end_expr = "coalesce(excerpt_end, length(text))"
    return join_lookup(pairs, sources, ["source_id"], "inner").selectExpr(
        *("doc_id", "source_id", "matches", "excerpt_word", "excerpt_start"),
        f"{end_expr} < length(text) AS goes_on",
        f"substring(text, excerpt_start + 1, if(source_id = doc_id, 0, {end_expr} - excerpt_start)) AS text",
    )


def _load_full_sources(docs: DataFrame, aligned: DataFrame) -> DataFrame:
    """Load the `unfinished` sources as full-text excerpts. There are usually few, so semi-join on them first."""
    full_text_bounds = (
        "0 AS excerpt_word",
        "0 AS excerpt_start",
        "int(NULL) AS excerpt_end",
    )
    pairs = aligned.selectExpr("doc_id", "inline(unfinished)", *full_text_bounds)
    source_ids = write_and_release_shuffle(
        pairs.selectExpr("source_id AS doc_id").distinct()
    )
    return _extract_excerpts(
        _deduplicate_texts(docs.join(source_ids, "doc_id", "left_semi")), pairs
    )


def _group_by_document(excerpts: DataFrame) -> DataFrame:
    return excerpts.groupBy("doc_id").agg(
        F.collect_list(F.struct(*excerpts.columns[1:])).alias("excerpts")
    )


def _total_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.expr("sum(octet_length(text))")).first()[0] or 0


def _align_in_waves(
    rule: _PassageCriteria, texts: DataFrame, excerpts: DataFrame, wave_bytes: int
) -> DataFrame:
    """Return the `passages` and `unfinished` sources of each document that has excerpts.

    The excerpts can total several times the corpus size, so documents are hash-partitioned into waves of at most about
    `wave_bytes` of excerpts. Each wave's shuffle files are released before the next wave starts.
    """
    wave_count = _total_text_bytes(excerpts) // (wave_bytes + 1) + 1
    wave_results = []
    for wave in range(wave_count):
        wave_filter = f"pmod(xxhash64(bigint(doc_id)), {wave_count}) = {wave}"
        matched = texts.filter(wave_filter).join(
            _group_by_document(excerpts.filter(wave_filter)), "doc_id"
        )
        packed = matched.selectExpr("struct(text, doc_id, excerpts) AS work")
        aligned = add_arrow_columns(
            packed,
            "work",
            f"{_PASSAGES_SCHEMA}, {_UNFINISHED_SCHEMA}",
            lambda: partial(_align_excerpts, rule),
        )
        wave_results.append(
            write_and_release_shuffle(
                aligned.select("work.doc_id", "passages", "unfinished")
            )
        )
    return union_all(wave_results)


def _align_excerpts(rule: _PassageCriteria, work: pa.StructArray) -> list[pa.Array]:
    passages_by_doc, unfinished = zip(*_align_documents(rule, work))
    return [
        pa.array(passages_by_doc, _PASSAGES_ARROW_TYPE),
        pa.array(unfinished, _UNFINISHED_ARROW_TYPE),
    ]


def _finish_and_remove_passages(
    rule: _PassageCriteria, work: pa.StructArray
) -> list[pa.Array]:
    passage_lists = work.field("passages")
    flat_passages = map(
        Passage,
        *(field.to_numpy().tolist() for field in passage_lists.flatten().flatten()),
    )
    existing_by_doc = (
        list(islice(flat_passages, count))
        for count in passage_lists.value_lengths().fill_null(0).to_numpy().tolist()
    )
    passages_by_doc = [
        _drop_nested_passages(existing + new)
        for existing, (new, _) in zip(existing_by_doc, _align_documents(rule, work))
    ]
    spans = ([passage[:2] for passage in passages] for passages in passages_by_doc)
    return [
        pa.array(passages_by_doc, _PASSAGES_ARROW_TYPE),
        *build_removal_columns(work.field("text").cast(pa.binary()).to_pylist(), spans),
    ]


def _align_documents(
    rule: _PassageCriteria, work: pa.StructArray
) -> Iterator[tuple[list[Passage], list[tuple[int, list[int]]]]]:
    """Return each document's passages, and the id and matches of each source whose excerpt was too short."""
    excerpts = work.field("excerpts").flatten()
    excerpt_counts = work.field("excerpts").value_lengths().fill_null(0).to_numpy()
    source_ids, *position_fields = (
        excerpts.field(name).to_numpy(zero_copy_only=False)
        for name in _Excerpt._fields[:-1]
    )
    row_indices = segment_ids(excerpt_counts)
    doc_indices = segment_ids(excerpt_counts[excerpt_counts > 0])
    is_self_match = (
        source_ids == work.field("doc_id").to_numpy(zero_copy_only=False)[row_indices]
    )
    _, word_offsets, _, end_truncated = fields = [
        source_ids,
        *(field * ~is_self_match for field in position_fields),
    ]
    doc_texts = work.field("text").filter(excerpt_counts > 0).cast(pa.large_binary())
    matches = excerpts.field("matches")
    excerpt_texts = excerpts.field("text").cast(pa.large_binary()).dictionary_encode()
    texts = _WordLists(pa.concat_arrays([doc_texts, excerpt_texts.dictionary]))
    source_indices = np.where(
        is_self_match, doc_indices, len(doc_texts) + excerpt_texts.indices.to_numpy()
    )
    pairs = TextPairs(
        texts.hashes,
        *texts.ranges(doc_indices),
        *texts.ranges(source_indices),
        word_offsets > 0,
        end_truncated,
        is_self_match,
    )
    pair_indices = segment_ids(matches.value_lengths().to_numpy() // 3)
    relative_matches = matches.flatten().to_numpy().reshape(-1, 3) - np.outer(
        word_offsets[pair_indices], [0, 1, 0]
    )
    candidates = screen(
        pairs,
        pair_indices,
        relative_matches,
        rule.min_words,
        rule.min_identity,
        rule.max_edits,
    )

    passages_by_doc = [[] for _ in excerpt_counts]
    unfinished = [[] for _ in excerpt_counts]
    for row, doc_candidates in groupby(
        candidates, key=lambda candidate: row_indices[candidate[0]]
    ):
        for pair, screened in sorted(
            doc_candidates, key=lambda candidate: source_ids[candidate[0]]
        ):
            words = texts[doc_indices[pair]]
            excerpt = _Excerpt(
                *(field.item(pair) for field in fields), texts[source_indices[pair]]
            )
            try:
                passages = _find_source_passages(
                    rule, screened, words, excerpt, same_text=is_self_match[pair]
                )
            except ExcerptTooShortError:
                unfinished[row].append((excerpt.source_id, matches[pair].as_py()))
                continue
            passages_by_doc[row] += passages
            # Once a passage covers the full text, any passage from a later source would be nested in it.
            if any(passage.n_words == len(words.hashes) for passage in passages):
                break
    return zip(map(_drop_nested_passages, passages_by_doc), unfinished)


def _drop_nested_passages(passages: list[Passage]) -> list[Passage]:
    """Sort the passages and drop any contained in another. For identical spans, keep the earliest source."""
    outermost: list[Passage] = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, p)):
        if not outermost or passage.end > outermost[-1].end:
            outermost.append(passage)
    return outermost


def _find_source_passages(
    rule: _PassageCriteria,
    screened: ScreenedMatches,
    words: _WordList,
    excerpt: _Excerpt,
    same_text: bool,
) -> list[Passage]:
    """Find the passages duplicated from a single source."""
    source_id, word_offset, byte_offset, end_truncated, source = excerpt
    self_offset = word_offset if same_text else inf
    truncation = ExcerptTruncation(word_offset > 0, end_truncated)
    passages = []
    alignments = _find_passage_alignments(
        rule, screened, words.hashes, source.hashes, self_offset, truncation
    )
    for start, end, source_start, source_end, edits in _drop_nested_passages(
        alignments
    ):
        start_byte, end_byte = source.span(source_start, source_end)
        passages.append(
            Passage(
                *words.span(start, end),
                source_id,
                byte_offset + start_byte,
                byte_offset + end_byte,
                end - start,
                edits,
            )
        )
    return passages


def _find_passage_alignments(
    rule: _PassageCriteria,
    screened: ScreenedMatches,
    words: WordHashes,
    source: WordHashes,
    self_offset: float,
    truncation: ExcerptTruncation,
) -> list[Alignment]:
    """Find the chain alignments that qualify as passages, then search for a passage around each uncovered match."""
    alignments = []
    is_passage = partial(rule.admits, _RetainedWordCounter(words), self_offset)
    for chain in find_chains(screened.matches, overlap=rule.seed_words - 1):
        start, source_start, length = chain[0]
        if len(chain) > 1 or chain[0] in screened.extensible:
            alignments += filter(
                is_passage,
                align_chain(
                    chain, words, source, rule.min_words // 4, self_offset, truncation
                ),
            )
        elif length >= rule.min_words:
            alignments.append(
                Alignment(start, start + length, source_start, source_start + length, 0)
            )

    pending = sorted(alignments, reverse=True)
    covered_end = 0
    for match in sorted(
        screened.searchable, key=lambda m: (m.word, -m.length, m.source_word)
    ):
        while pending and pending[-1].start <= match.word:
            covered_end = max(covered_end, pending.pop().end)
        if match.word + match.length > covered_end:
            candidates = find_alignments_around(
                match,
                words,
                source,
                rule.min_words,
                rule.max_edits,
                self_offset,
                truncation,
            )
            if best := next(filter(is_passage, candidates), None):
                alignments.append(best)
                covered_end = best.end
    return alignments
