"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Compute each text's compact windows under several hash functions. Join each window only to the
   first window with the same min-hash, its *source*, so a passage found in a million documents
   produces just a million collisions.
2. Within each document, combine the intervals of colliding windows across hash functions. Ranges
   where enough intervals overlap become candidate regions.
3. Fetch the words of each region and its sources, and compare their shingles.
4. A source may contain only part of a passage. Passages that collide under every hash function but
   appear in none of their sources are therefore matched with each other by content digest, so no
   exact duplicate is missed.
5. A source may also be a less similar variant. A region with words remaining is therefore compared,
   in blocks, with its *peers*: all distinct earlier regions with the same sources. Any two passages
   with enough collisions are thus compared, regardless of where their min-hashes first appeared.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.llm.batches import arrow_struct, as_objects, iter_sliced_batches
from rarescore.llm.compact_windows import (
    ShingleIndex,
    compact_windows,
    lookup_values,
    merged,
    passage_digests,
    rehash,
    find_true_runs,
    shingle_hashes,
    similar_ranges,
    word_hashes,
)
from rarescore.llm.documents import WORD
from rarescore.session import (
    checkpoint,
    scratch_folder,
    setting,
    get_shuffle_partitions,
    stage_to_parquet,
)

REPEAT = "struct<start: int, stop: int, source_id: bigint, similarity: double>"

FOUND = f"doc_id bigint, text_hash bigint, repeat {REPEAT}"

# Regions are expanded to multiples of this many words, so that the many requests for a common
# passage deduplicate to a few distinct ranges.
GRID_WORDS = 16

# Peer groups are split into blocks of about this many words, and every pair of blocks is compared.
BLOCK_WORDS = 2**17

# A window is packed into one integer: hash seed, number of additional start offsets, first offset.
WINDOW = np.dtype([("seed", "<u2"), ("further", "<u2"), ("first", "<i4")])


@dataclass(frozen=True)
class PassageSettings:
    """Settings for detecting duplicate passages.

    Attributes:
        min_words: Minimum passage length, in words.
        shingle_words: Words per shingle.
        min_similarity: Minimum Jaccard similarity between two passages' shingles.
        n_hashes: Number of min-hash functions.
        min_collisions: Number of min-hashes that must collide for a passage to be verified. With 3
            of 5, a minimum-length passage with similarity 0.8 is verified 94% of the time.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 5
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words < 2**16:
            raise SettingsError("min_words must be from shingle_words to 65,535")
        if not 0 < self.min_similarity <= 1:
            raise SettingsError("the similarity must lie in (0, 1]")
        if not 1 <= self.min_collisions <= self.n_hashes:
            raise SettingsError("min_collisions must be from 1 to n_hashes")

    @property
    def min_shingles(self) -> int:
        """Minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1


STANDARD_SETTINGS = PassageSettings()


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Remove from each text the passages that also appear in a document with a lower id.

    Each output row has ``doc_id``, the remaining ``text``, ``n_removed_words`` and ``repeats``:
    zero-based word ranges, each with its source and similarity. ``n_borrowers`` counts the documents
    that have this one as a source, and ``is_repeated`` is true if it has repeats or is a source.

    Matching ignores ASCII case and whitespace differences. Null, empty or short texts and rows with
    a null id are returned unchanged, as are passages repeated only within one document. Texts are
    searched in full regardless of length. Rows with the same id are not compared with each other, so
    duplicate rows get identical results. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    # Each step's shuffle files can be deleted as soon as its output is written.
    shuffle_cleanup = setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )
    with shuffle_cleanup, scratch_folder(spark) as folder:
        collisions = _find_collisions(
            stage_to_parquet(_build_windows(texts, settings), f"{folder}/windows")
        )
        regions = stage_to_parquet(
            _candidate_regions(collisions, settings), f"{folder}/regions"
        )
        verified_regions = stage_to_parquet(
            _verify_regions(_fetch_excerpts(regions, texts), settings),
            f"{folder}/verdicts",
        )
        source_repeats = verified_regions.select(
            "doc_id", "text_hash", F.explode("repeats").alias("repeat")
        )
        exact_repeats = _match_unresolved(verified_regions, settings.min_words)
        known_repeats = stage_to_parquet(
            source_repeats.unionByName(exact_repeats), f"{folder}/known"
        )
        peers = stage_to_parquet(_group_peers(verified_regions), f"{folder}/peers")
        peer_repeats = _match_peers(verified_regions, peers, settings)
        repeats = stage_to_parquet(
            known_repeats.unionByName(
                _attribute_new_repeats(peer_repeats, known_repeats)
            )
        )
    return _remove_repeats(docs, repeats)


def _build_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per compact window, with its min-hash and packed range of start offsets."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text", 2**19):
            words, offsets = word_hashes(as_objects(batch["text"]))
            starts = offsets[:-1]
            stops = offsets[1:] - settings.shingle_words + 1
            shingles = shingle_hashes(words, settings.shingle_words)
            for seed in range(settings.n_hashes):
                hashes = rehash(shingles, seed)
                windows = compact_windows(hashes, starts, stops, settings.min_shingles)
                pivots, first_starts, last_starts = windows[:, windows[0].argsort()]
                rows = np.searchsorted(offsets, pivots, side="right") - 1
                fields = (
                    np.full(len(rows), seed),
                    last_starts - first_starts,
                    first_starts - starts[rows],
                )
                yield pa.record_batch(
                    {
                        "min_hash": hashes[pivots].view(np.int64),
                        "doc_id": batch["doc_id"].take(rows),
                        "window": np.rec.fromarrays(fields, WINDOW).view(
                            "<i8", np.ndarray
                        ),
                    }
                )

    schema = "min_hash bigint, doc_id bigint, window bigint"
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        generate_windows, schema
    )


def _find_collisions(windows: DataFrame) -> DataFrame:
    """Join each later window to its ``source``, the first window with the same min-hash."""
    window_key = F.struct("doc_id", "window")
    sources = windows.groupBy("min_hash").agg(
        F.min(window_key).alias("source"), F.count("*").alias("n")
    )
    shared_hashes = sources.filter("n > 1").hint("shuffle_hash")
    return windows.join(shared_hashes, "min_hash").filter(window_key != F.col("source"))


def _candidate_regions(collisions: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find each document's candidate regions from its collisions and list the word ranges to fetch.

    The row for the region's own range also holds the runs of start offsets that collide under every
    hash function, and the region's peer group keys.
    """

    def expand_to_grid(
        first_starts: np.ndarray, last_starts: np.ndarray
    ) -> list[tuple[int, int]]:
        starts = np.maximum(first_starts // GRID_WORDS - 1, 0) * GRID_WORDS
        stops = ((last_starts + settings.min_words) // GRID_WORDS + 2) * GRID_WORDS
        return list(zip(starts.tolist(), stops.tolist(), strict=True))

    def generate_requests(doc_id: int, flat_triples: list[int]) -> Iterator[tuple]:
        doc_windows, source_ids, source_windows = (
            np.array(flat_triples, "<i8").reshape(-1, 3).T
        )
        first_starts, last_starts = _window_start_bounds(doc_windows)
        end_counts = np.bincount(last_starts + 1)
        n_collisions = np.cumsum(
            np.bincount(first_starts, minlength=len(end_counts)) - end_counts
        )
        if not (
            candidate_runs := find_true_runs(n_collisions >= settings.min_collisions)
        ):
            return
        source_ranges = expand_to_grid(*_window_start_bounds(source_windows))
        columns = (
            first_starts.tolist(),
            last_starts.tolist(),
            source_ids.tolist(),
            source_ranges,
        )
        collision_rows = list(zip(*columns, strict=True))
        for start, stop in merged(
            expand_to_grid(*(np.array(candidate_runs) - [0, 1]).T)
        ):
            full_collision_runs = find_true_runs(
                n_collisions[start:stop] >= settings.n_hashes
            )
            search_bounds = first_starts.searchsorted(
                np.array([start, stop + 1]) - settings.min_words
            )
            ranges_by_source = defaultdict(set)
            starts_by_source = defaultdict(list)
            for first, last, source_id, word_range in collision_rows[
                slice(*search_bounds)
            ]:
                if last >= start:
                    starts_by_source[source_id].append(
                        slice(max(first - start, 0), last + 1 - start)
                    )
                    if source_id != doc_id:
                        ranges_by_source[source_id].add(word_range)
            groups = list(
                _peer_group_keys(
                    starts_by_source, stop - start, settings.min_collisions
                )
            )
            yield doc_id, start, doc_id, start, stop, full_collision_runs, groups
            for source_id, ranges in ranges_by_source.items():
                for word_range in merged(ranges):
                    yield doc_id, start, source_id, *word_range, None, None

    triples = F.sort_array(
        F.collect_set(F.array("window", "source.doc_id", "source.window"))
    )
    by_document = collisions.groupBy("doc_id").agg(F.flatten(triples).alias("all"))
    return _flat_map(
        by_document.filter(F.size("all") >= 3 * settings.min_collisions),
        generate_requests,
        """doc_id bigint, region int, holder bigint, start int, stop int,
           unanimous array<array<int>>, groups array<bigint>""",
    )


def _peer_group_keys(
    starts_by_source: dict[int, list[slice]], n_starts: int, min_collisions: int
) -> Iterator[int]:
    """Yield a region's peer group keys, given the start offsets at which each source collides.

    Two passages that share enough min-hashes both yield the latest source of those hashes. The
    earliest sources, such as that of a boilerplate phrase, are not needed to group them together.
    """
    n_collisions = np.zeros(n_starts, np.int32)
    for source_id, windows in sorted(starts_by_source.items()):
        for starts in windows:
            n_collisions[starts] += 1
        if any(n_collisions[starts].max() >= min_collisions for starts in windows):
            yield source_id


def _window_start_bounds(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last start offsets of each packed window."""
    fields = windows.view(WINDOW)
    return fields["first"], fields["first"] + fields["further"]


def _fetch_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct word range once, then group the excerpts by region."""
    ranges = requests.groupBy("holder").agg(
        F.expr("collect_set(struct(start, stop)) AS ranges")
    )
    texts_with_ranges = texts.withColumnRenamed("doc_id", "holder").join(
        ranges, "holder"
    )

    def extract_ranges(
        doc_id: int, text_hash: int, text: bytes, ranges: list[dict]
    ) -> Iterator[tuple]:
        words = text.split()
        for start, stop in map(dict.values, ranges):
            yield doc_id, start, stop, text_hash, b" ".join(words[start:stop])

    excerpts = _flat_map(
        texts_with_ranges.selectExpr(
            "holder", "xxhash64(text)", "binary(text)", "ranges"
        ),
        extract_ranges,
        "holder bigint, start int, stop int, text_hash bigint, words binary",
    )
    excerpt = F.struct("holder", "text_hash", "words", "unanimous", "groups")
    joined = requests.join(excerpts, ["holder", "start", "stop"])
    return joined.groupBy("doc_id", "region").agg(F.collect_set(excerpt))


def _verify_regions(regions: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each region's ``repeats`` and the offsets and digests of its unresolved passages.

    The region's words are kept for peer matching. ``is_open`` is true if any word is not covered by
    a repeat.
    """
    schema = f"""doc_id bigint, text_hash bigint, repeats array<{REPEAT}>,
                 starts array<int>, digests array<bigint>, region int, groups array<bigint>,
                 words binary, n_words int, is_open boolean"""
    verified_regions = _flat_map(regions, partial(_verify_region, settings), schema)
    return verified_regions.withColumn("content", F.xxhash64("words"))


def _verify_region(
    settings: PassageSettings, doc_id: int, region: int, excerpts: list[dict]
) -> Iterator[tuple]:
    min_shingles = settings.min_shingles
    overlap = settings.shingle_words - 1
    excerpts = list(_with_hashes(excerpts, settings))
    for query in (excerpt for excerpt in excerpts if excerpt["holder"] == doc_id):
        repeats, unresolved = [], np.zeros(len(query["digests"]), bool)
        for start, stop in query["unanimous"]:
            unresolved[start:stop] = True
        for source in (excerpt for excerpt in excerpts if excerpt["holder"] != doc_id):
            pair = query["shingles"], source["shingles"]
            matches = list(similar_ranges(*pair, min_shingles, settings.min_similarity))
            is_exact_match, _ = lookup_values(query["digests"], source["digests"])
            unresolved[is_exact_match] = False
            for start, stop in find_true_runs(is_exact_match):
                if not any(
                    a <= start and stop + min_shingles - 1 <= b for a, b, _ in matches
                ):
                    matches.append((start, stop + min_shingles - 1, 1.0))
            repeats += [
                (region + a, region + b + overlap, source["holder"], s)
                for a, b, s in matches
            ]
        starts = (region + unresolved.nonzero()[0]).astype(np.int32)
        n_words = len(query["shingles"]) + overlap
        has_remaining_words = merged(repeat[:2] for repeat in repeats) != [
            [region, region + n_words]
        ]
        peer_fields = (
            region,
            query["groups"],
            query["words"],
            n_words,
            has_remaining_words,
        )
        yield doc_id, query["text_hash"], repeats, starts, query["digests"][
            unresolved
        ], *peer_fields


def _with_hashes(excerpts: list[dict], settings: PassageSettings) -> Iterator[dict]:
    """Add ``shingles`` and passage ``digests`` to excerpts, skipping those under ``min_words``."""
    words, offsets = word_hashes([excerpt["words"] for excerpt in excerpts])
    shingles = shingle_hashes(words, settings.shingle_words)
    digests = passage_digests(shingles, settings.min_shingles)
    for excerpt, (start, stop) in zip(
        excerpts, pairwise(offsets.tolist()), strict=True
    ):
        if stop - start >= settings.min_words:
            yield excerpt | {
                "shingles": shingles[start : stop - settings.shingle_words + 1],
                "digests": digests[start : stop - settings.min_words + 1],
            }


def _match_unresolved(verified_regions: DataFrame, min_words: int) -> DataFrame:
    """Find exact duplicates among the passages that appear in none of their sources."""
    passages = verified_regions.selectExpr(
        "doc_id", "text_hash", "inline(arrays_zip(starts, digests)) AS (start, digest)"
    )
    digest_stats = passages.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_digests = digest_stats.filter("source_id < last_id")
    duplicates = passages.join(shared_digests, "digest").filter("source_id < doc_id")
    repeat = (
        f"struct(start, start + {min_words:d} AS stop, source_id, 1D AS similarity)"
    )
    return duplicates.selectExpr("doc_id", "text_hash", f"{repeat} AS repeat")


def _group_peers(verified_regions: DataFrame) -> DataFrame:
    """List each peer group's regions, deduplicated by content and keeping the lowest ``doc_id``.

    The dropped regions are exact duplicates, so they have no words left to remove.
    """
    members = verified_regions.select(
        "content", "doc_id", F.explode("groups").alias("group")
    )
    first_occurrences = members.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.collect_set("group").alias("groups")
    )
    regions = verified_regions.select(
        "content", "doc_id", "text_hash", "region", "n_words", "is_open"
    )
    distinct_regions = regions.join(first_occurrences, ["content", "doc_id"])
    return distinct_regions.withColumn("group", F.explode("groups"))


def _match_peers(
    verified_regions: DataFrame, peers: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Compare each region that has words left with all earlier peers, one block pair at a time."""
    group_stats = peers.groupBy("group").agg(
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_open_id"),
        F.least(F.ceil(F.sum("n_words") / BLOCK_WORDS), F.count("*")).alias("n_blocks"),
    )
    join_keys = ["doc_id", "text_hash", "region"]
    # Checkpoint because Spark only splits a skewed partition if the other side is not an aggregate.
    block_assignments = peers.join(
        checkpoint(group_stats.filter("first_id < last_open_id")), "group"
    ).selectExpr(
        *join_keys,
        "group",
        "groups",
        "n_blocks",
        "pmod(content, n_blocks) AS block",
        """explode(array_compact(array(if(is_open AND doc_id > first_id, true, NULL),
                                       if(doc_id < last_open_id, false, NULL)))) AS asks""",
    )
    replicated = block_assignments.join(
        verified_regions.select(*join_keys, "words", "repeats"), join_keys
    )
    replicated = replicated.withColumn(
        "other", F.expr("explode(sequence(0, n_blocks - 1))")
    ).selectExpr(
        "group",
        "if(asks, block * n_blocks + other, other * n_blocks + block) AS blocks",
        "struct(doc_id, text_hash, region, groups, asks, words, repeats) AS member",
    )
    # Blocks are small but compute-heavy, so AQE must not coalesce their partitions by size.
    repartitioned = replicated.repartition(
        get_shuffle_partitions(peers.sparkSession), "group", "blocks"
    )
    block_pairs = (
        repartitioned.groupBy("group", "blocks")
        .agg(F.collect_list("member"))
        .drop("blocks")
    )
    return _flat_map(
        block_pairs, partial(_verify_peers, settings), FOUND, rows_at_once=1
    )


def _verify_peers(
    settings: PassageSettings, group: int, members: list[dict]
) -> Iterator[tuple]:
    """Yield repeats that remove additional words from the query regions (those with ``asks``)."""
    min_shingles = settings.min_shingles
    overlap = settings.shingle_words - 1
    members = sorted(
        _with_hashes(members, settings), key=lambda member: member["doc_id"]
    )
    if not (sources := [member for member in members if not member["asks"]]):
        return
    source_ids = [source["doc_id"] for source in sources]
    index = ShingleIndex([source["shingles"] for source in sources])
    for query in (
        member
        for member in members
        if member["asks"] and member["doc_id"] > source_ids[0]
    ):
        region = query["region"]
        shingles = query["shingles"]
        matches = []
        remaining = np.arange(len(shingles) + overlap)
        for repeat in query["repeats"]:
            remaining[repeat["start"] - region : repeat["stop"] - region] = -1
        latest_starts = _latest_starts(remaining, settings)
        n_earlier = bisect_left(source_ids, query["doc_id"])
        # Peers that share several groups are compared only in the one with the lowest key.
        earlier_groups = {other for other in query["groups"] if other < group}
        for i in index.candidates(
            shingles, latest_starts, n_earlier, settings.min_similarity
        ):
            if earlier_groups.isdisjoint(sources[i]["groups"]):
                pair = shingles, sources[i]["shingles"]
                for a, b, similarity in similar_ranges(
                    *pair, min_shingles, settings.min_similarity
                ):
                    matches.append(
                        (region + a, region + b + overlap, source_ids[i], similarity)
                    )
                    remaining[a : b + overlap] = -1
                # Later documents only need checking for the words that this one did not match.
                if source_ids[i + 1 : i + 2] != [source_ids[i]]:
                    latest_starts[:] = _latest_starts(remaining, settings)
        for repeat in _filter_new_repeats(matches, query["repeats"]):
            yield query["doc_id"], query["text_hash"], repeat


def _latest_starts(remaining: np.ndarray, settings: PassageSettings) -> np.ndarray:
    """Return, per shingle, the latest start of a passage that ends there and has a remaining word.

    ``remaining`` holds each word's position, or -1 if the word has been removed.
    """
    last_remaining = np.maximum.accumulate(remaining)[settings.shingle_words - 1 :]
    return np.minimum(
        last_remaining, np.arange(len(last_remaining)) + 1 - settings.min_shingles
    )


def _attribute_new_repeats(
    peer_repeats: DataFrame, known_repeats: DataFrame
) -> DataFrame:
    """Attribute each newly matched word to its earliest source across all blocks."""

    def select_new(
        doc_id: int, text_hash: int, found: list, known: list | None
    ) -> Iterator[tuple]:
        for repeat in _filter_new_repeats(
            [tuple(r.values()) for r in found], known or []
        ):
            yield doc_id, text_hash, repeat

    join_keys = ["doc_id", "text_hash"]
    peer_repeats = peer_repeats.groupBy(join_keys).agg(
        F.collect_set("repeat").alias("found")
    )
    known_repeats = known_repeats.groupBy(join_keys).agg(
        F.collect_set("repeat").alias("known")
    )
    return _flat_map(
        peer_repeats.join(known_repeats, join_keys, "left"), select_new, FOUND
    )


def _filter_new_repeats(found: list[tuple], known: list[dict]) -> Iterator[tuple]:
    """Yield the repeats not fully covered by known repeats or by those from earlier sources."""
    covered = merged((repeat["start"], repeat["stop"]) for repeat in known)
    for repeat in sorted(found, key=lambda r: (r[2], r[0], -r[1], -r[3])):
        if not any(start <= repeat[0] and repeat[1] <= stop for start, stop in covered):
            covered = merged([*covered, list(repeat[:2])])
            yield repeat


def _remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Join each document to its repeats and reuse count, and remove the repeats from its text."""
    doc_repeats = repeats.groupBy("doc_id").agg(
        F.expr("collect_set(struct(text_hash, repeat)) AS found")
    )
    reuse_counts = repeats.groupBy(F.col("repeat.source_id").alias("lender"))
    reuse_counts = reuse_counts.agg(
        F.count_distinct("doc_id").alias("n")
    ).withColumnRenamed("lender", "doc_id")
    joined = docs.select("doc_id", "text").join(
        doc_repeats.join(reuse_counts, "doc_id", "full"), "doc_id", "left"
    )
    text_repeats_expr = (
        "filter(found, it -> it.text_hash = xxhash64(make_valid_utf8(text))).repeat"
    )
    joined = joined.withColumn(
        "found", F.expr(f"coalesce({text_repeats_expr}, array())")
    )
    result_schema = f"text string, n_removed_words bigint, repeats array<{REPEAT}>"
    result_type = arrow_struct(result_schema)

    @F.arrow_udf(result_schema)
    def remove_ranges(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_word_ranges, as_objects(texts), found.to_pylist()), result_type
        )

    affected_text = F.when(F.size("found") > 0, F.make_valid_utf8("text"))
    return joined.withColumn("cut", remove_ranges(affected_text, "found")).selectExpr(
        "doc_id",
        "size(found) > 0 OR n IS NOT NULL AS is_repeated",
        "cut.n_removed_words",
        "coalesce(n, 0) AS n_borrowers",
        "cut.repeats",
        "coalesce(cut.text, text) AS text",
    )


def _remove_word_ranges(
    text: str | None, found: list[dict]
) -> tuple[str | None, int, list[tuple]]:
    """Remove word ranges and their trailing whitespace, merging ranges by source and similarity."""
    if text is None:
        return None, 0, []
    grouped_spans = defaultdict(list)
    for start, stop, *key in map(dict.values, found):
        grouped_spans[tuple(key)].append((start, stop))
    repeats = sorted(
        (*span, *key) for key, spans in grouped_spans.items() for span in merged(spans)
    )
    removed = merged(repeat[:2] for repeat in repeats)
    spaces_and_words = re.split(f"({WORD})", text)
    for start, stop in reversed(removed):
        del spaces_and_words[2 * start + 1 : 2 * stop + 1]
    return (
        "".join(spaces_and_words),
        sum(stop - start for start, stop in removed),
        repeats,
    )


def _flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    rows_at_once: int = 128,
) -> DataFrame:
    """Flat-map ``func`` over rows in Arrow batches, passing columns as positional arguments."""
    row_type = arrow_struct(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), rows_at_once):
                chunk = batch.slice(offset, rows_at_once)
                columns = (column.to_pylist() for column in chunk.columns)
                results = [
                    result for results in map(func, *columns) for result in results
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)
