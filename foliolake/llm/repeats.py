"""Spark job that removes duplicate byte or word windows from a corpus.

To avoid exploding the data into one row per window, each window gets an *anchor*: a fingerprint that depends
only on its content and is usually shared by adjacent windows. Identical windows have identical anchors.

1. Hash-partition the documents into *slabs* of a few megabytes. This is the only shuffle of the full texts.
2. Emit each slab's distinct anchors. Assign each repeated anchor a *group* keyed by the location of its
   first occurrence, so that consecutive anchors of a duplicated passage share a group.
3. Extract the windows with repeated anchors as short *pieces* and shuffle them by group.
4. Use a `WindowMatcher` to find exact duplicate windows among the pieces of each group.
5. Remove the spans covered by duplicate windows from each slab.

Hashes are only used to co-locate pieces, so collisions add work but never change the result. To limit skew,
anchors and pieces are deduplicated within each slab before the shuffle, and the windows of a hot anchor are
partitioned by their own content. Every step is deterministic, so Spark can safely retry failed tasks.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    to_list_array,
    to_binary_array,
    to_struct_array,
    flatten_strings,
    flatten_lists,
    mix64,
    dictionary_encode_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_spans,
)
from foliolake.llm.texts import TextUnits, sanitize_text

SLAB_BYTES = 2**22
HOT_ANCHOR_THRESHOLD = 20_000
SLABS_PER_TASK = 4
WINDOWS_PER_STEP = 2**15

# Size of the range of first occurrences that maps to one group, and maximum piece size, both in windows.
GROUP_WINDOWS = 64
PIECE_WINDOWS = 96

# Sentinel group ids: the anchor occurs only once, or is a hot key whose windows are shuffled individually.
UNIQUE, HOT = -1, -2

ANCHORS_SCHEMA = "bucket int, slab int, first_anchor int, names array<int>, places array<short>, counts array<int>"
GROUPS_SCHEMA = "slab int, anchors array<int>, groups array<long>"
PIECES_SCHEMA = "shard int, slab int, position int, windows int, group long, doc_id long, start int, piece binary"
REPEATS_SCHEMA = "slab int, position int, windows int"
RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


class WindowMatcher(Protocol):
    """Splitting, fingerprinting and matching strategy for one window type."""

    width: int
    within_document: bool

    def split(self, texts: pa.Array) -> TextUnits:
        """Split texts into the units (bytes or words) that make up a window."""

    def anchors(
        self, units: TextUnits, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit anchor and its position for each window that starts in ``[start, end)``.

        Positions are in units relative to ``start``. They only matter when ``within_document`` is true.
        """

    def classes(self, pieces: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Assign each window an equivalence class id. Pieces must be distinct and sorted by group.

        Windows share an id if and only if they are identical. As an exception, when ``within_document`` is
        false, identical windows that occur in only one piece may get different ids.
        """


def remove_duplicate_spans(
    docs: DataFrame,
    matcher: WindowMatcher,
    id_col: str,
    text_col: str,
    slab_bytes: int,
    hot_anchor: int,
) -> DataFrame:
    """Remove duplicate spans, returning one `RESULT_SCHEMA` row per input row. Spans are in units, end exclusive."""
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 16)).first()[0]
        or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_slabs = max(math.ceil(total_bytes / slab_bytes), 2 * parallelism)
    job = _SpanDedupJob(
        matcher, hot_anchor, buckets=math.ceil(n_slabs / SLABS_PER_TASK), shards=n_slabs
    )

    def group_by(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(max(job.buckets, parallelism), key).groupBy(F.col(key))

    slabs = group_by(
        texts_df.withColumn(
            "slab", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slabs)).cast("int")
        ),
        "slab",
    )
    anchors_df = slabs.applyInArrow(
        lambda rows: job.report_anchors(rows), ANCHORS_SCHEMA
    )
    groups_df = group_by(anchors_df, "bucket").applyInArrow(
        lambda rows: job.assign_groups(rows), GROUPS_SCHEMA
    )
    pieces_df = slabs.cogroup(group_by(groups_df, "slab")).applyInArrow(
        lambda rows, groups: job.cut_pieces(rows, groups), PIECES_SCHEMA
    )
    repeats_df = group_by(pieces_df, "shard").applyInArrow(
        lambda rows: job.match_pieces(rows), REPEATS_SCHEMA
    )
    return slabs.cogroup(group_by(repeats_df, "slab")).applyInArrow(
        lambda rows, repeats: job.remove(rows, repeats), RESULT_SCHEMA
    )


class _Slab(NamedTuple):
    """A slab's documents, sorted by id. ``ranks`` holds the ids with nulls replaced by the maximum int64."""

    number: int
    ids: pa.ChunkedArray
    ranks: np.ndarray
    units: TextUnits

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.units.offsets, positions, "right") - 1


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor and anchor position.

    ``order`` sorts the runs by anchor, and ``runs`` holds the offset of each distinct anchor in that order.
    ``keys`` holds the distinct anchors, with the bucket id in the high 32 bits and a short hash in the low 32.
    """

    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    order: np.ndarray
    runs: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _SpanDedupJob:
    matcher: WindowMatcher
    hot_anchor: int
    buckets: int
    shards: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Return the slab's distinct anchors, packed into one row per bucket."""
        slab = self._slab(rows)
        starts, _, positions, order, runs, keys = self._stretches(slab)
        first_starts = starts[np.minimum.reduceat(order, runs[:-1])]
        occurrences = (
            positions if self.matcher.within_document else slab.row_at(starts)
        )[order]
        is_repeated = np.minimum.reduceat(occurrences, runs[:-1]) < np.maximum.reduceat(
            occurrences, runs[:-1]
        )
        bucket_offsets = run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                "slab": np.full(len(bucket_offsets) - 1, slab.number, np.int32),
                "first_anchor": bucket_offsets[:-1].astype(np.int32),
                "names": to_list_array(keys.astype(np.int32), bucket_offsets),
                "places": to_list_array(
                    (first_starts // GROUP_WINDOWS).astype(np.int16), bucket_offsets
                ),
                "counts": to_list_array(
                    np.where(is_repeated, np.diff(runs), 1).astype(np.int32),
                    bucket_offsets,
                ),
            }
        )

    def assign_groups(self, rows: pa.Table) -> pa.Table:
        """Assign group ids to this bucket's repeated anchors and return the assignments per slab."""
        rows = rows.sort_by("slab")
        (hashes, offsets), (positions, _), (counts, _) = (
            flatten_lists(rows[c]) for c in ("names", "places", "counts")
        )
        row_idx = offsets_to_segment_ids(offsets)
        order = (
            np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes))) & 0xFFFFFFFF
        )
        runs = run_offsets(hashes[order])
        first_idx = order[runs[:-1]]
        totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
        anchor_groups = rows["slab"].to_numpy().astype(np.int64)[
            row_idx[first_idx]
        ] << 16 | positions[first_idx].view(np.uint16)
        anchor_groups[totals > self.hot_anchor], anchor_groups[totals == 1] = (
            HOT,
            UNIQUE,
        )
        groups = np.empty(len(hashes), np.int64)
        groups[order] = np.repeat(anchor_groups, np.diff(runs))
        repeated_idx = np.flatnonzero(groups != UNIQUE)
        anchors = (
            repeated_idx
            + (rows["first_anchor"].to_numpy() - offsets[:-1])[row_idx[repeated_idx]]
        )
        bounds = np.searchsorted(repeated_idx, offsets)
        columns = {
            "anchors": to_list_array(anchors.astype(np.int32), bounds),
            "groups": to_list_array(groups[repeated_idx], bounds),
        }
        return pa.table({"slab": rows["slab"], **columns}).filter(np.diff(bounds) > 0)

    def cut_pieces(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract the slab's candidate pieces. Duplicates within the slab are emitted as positions only."""
        slab = self._slab(rows)
        position, windows, group = self._piece_bounds(slab, assignments)
        data, edges, offsets = slab.units
        codes, dictionary = dictionary_encode_spans(
            data, edges[position], edges[position + windows + self.matcher.width - 1]
        )
        row_idx = slab.row_at(position)
        doc_id = slab.ranks[row_idx]
        start = position - offsets[row_idx]
        is_duplicate = _has_earlier_occurrence(codes, self._order(doc_id, start))
        dictionary = dictionary.cast(pa.binary())
        content, bounds = flatten_strings(dictionary)
        group = np.where(
            group == HOT,
            hash_spans(content, bounds[:-1], bounds[1:]).view(np.int64)[codes],
            group,
        )
        is_first = ~is_duplicate
        pieces = _build_repeat_columns(
            slab.number, position[is_first], windows[is_first]
        ) | {
            "shard": (mix64(group[is_first]) % np.uint64(self.shards)).astype(np.int32),
            "group": group[is_first],
            "doc_id": doc_id[is_first],
            "start": start[is_first].astype(np.int32),
            "piece": dictionary.take(codes[is_first]),
        }
        duplicates = _build_repeat_columns(
            slab.number,
            *_merge_adjacent_ranges(position[is_duplicate], windows[is_duplicate])[:2],
        )
        duplicates["shard"] = duplicates["slab"]
        return pa.concat_tables(
            [pa.table(pieces), pa.table(duplicates)], promote_options="default"
        )

    def match_pieces(self, rows: pa.Table) -> pa.Table:
        """Return the runs of windows in this shard's pieces that have an earlier occurrence."""
        known_duplicates = rows.filter(rows["piece"].is_null()).select(
            ["slab", "position", "windows"]
        )
        rows = rows.filter(rows["piece"].is_valid()).sort_by("group")
        if not len(rows):
            return known_duplicates
        slab, position, windows, group, doc_id, start = (
            rows[name].to_numpy()
            for name in ("slab", "position", "windows", "group", "doc_id", "start")
        )
        encoded = rows["piece"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        sort_keys = self._order(doc_id, start)
        is_duplicate = _has_earlier_occurrence(codes, sort_keys)
        earliest_idx = np.flatnonzero(~is_duplicate)
        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[codes[earliest_idx]] = earliest_idx

        # Compare windows once per distinct piece, then apply the result to all occurrences tied for earliest.
        classes = self.matcher.classes(encoded.dictionary, group[distinct_idx])
        piece_codes, window_idx = offsets_to_segment_ids(
            lengths_to_offsets(windows[distinct_idx])
        ), concat_ranges(0, windows[distinct_idx])
        is_repeat = _has_earlier_occurrence(
            classes,
            sort_keys[distinct_idx][piece_codes]
            + window_idx * self.matcher.within_document,
        )
        run_starts, run_lengths, piece_codes = _merge_adjacent_ranges(
            window_idx[is_repeat],
            np.ones_like(window_idx[is_repeat]),
            piece_codes[is_repeat],
        )
        first_run, end_run = (
            np.searchsorted(piece_codes, codes[earliest_idx], side)
            for side in ("left", "right")
        )
        row_idx = np.repeat(earliest_idx, end_run - first_run)
        run_idx = concat_ranges(first_run, end_run - first_run)
        partial_matches = pa.table(
            _build_repeat_columns(
                slab[row_idx],
                position[row_idx] + run_starts[run_idx],
                run_lengths[run_idx],
            )
        )
        return pa.concat_tables(
            [
                known_duplicates,
                rows.select(known_duplicates.column_names).filter(is_duplicate),
                partial_matches,
            ]
        )

    def remove(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove the units covered by duplicate windows from the slab's documents."""
        slab = self._slab(rows)
        data, edges, offsets = slab.units
        repeats = repeats.sort_by("position")
        starts = repeats["position"].to_numpy().astype(np.int64)
        ends = starts + repeats["windows"].to_numpy() + self.matcher.width - 1
        row_idx = slab.row_at(starts)
        runs = run_offsets(row_idx, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        row_idx = row_idx[runs[:-1]]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        bounds = np.concatenate(
            [[0], np.column_stack([edges[starts], edges[ends]]).ravel(), [len(data)]]
        )
        deduped = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
        return pa.table(
            {
                "doc_id": slab.ids,
                "n_units": np.diff(offsets),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": to_list_array(
                    to_struct_array(
                        start=starts - offsets[row_idx], end=ends - offsets[row_idx]
                    ),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    deduped,
                    edges[offsets]
                    - lengths_to_offsets(edges[ends] - edges[starts])[span_offsets],
                ),
            }
        )

    def _slab(self, rows: pa.Table) -> _Slab:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return _Slab(
            rows["slab"][0].as_py(),
            rows["doc_id"],
            ranks,
            self.matcher.split(rows["text"]),
        )

    def _stretches(self, slab: _Slab) -> _AnchorRuns:
        offsets = slab.units.offsets
        width = self.matcher.width
        n_windows = max(offsets[-1] - width + 1, 0)
        tail_lengths = np.minimum(np.diff(offsets), width - 1)
        is_valid_start = np.ones(offsets[-1], bool)
        is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        batches = [np.zeros((4, 0), np.int64)]
        for start in range(0, n_windows, WINDOWS_PER_STEP):
            end = min(start + WINDOWS_PER_STEP, n_windows)
            anchors, positions = self.matcher.anchors(slab.units, start, end)
            runs = run_offsets(anchors, positions, is_valid_start[start:end])
            run_starts = runs[:-1]
            batch = np.stack(
                [
                    start + run_starts,
                    np.diff(runs),
                    start + positions[run_starts],
                    anchors[run_starts].view(np.int64),
                ]
            )
            batches.append(batch[:, is_valid_start[start + run_starts]])
        starts, lengths, positions, hashes = np.hstack(batches)
        keys = (mix64(hashes) % np.uint64(self.buckets << 32)).astype(np.int64)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        return _AnchorRuns(
            starts, lengths, positions, order, runs, keys[order[runs[:-1]]]
        )

    def _piece_bounds(
        self, slab: _Slab, assignments: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and group id of each piece."""
        starts, lengths, _, order, runs, keys = self._stretches(slab)
        anchor_groups = np.full(len(keys), UNIQUE)
        groups = np.empty(len(starts), np.int64)
        anchor_groups[flatten_lists(assignments["anchors"])[0]] = flatten_lists(
            assignments["groups"]
        )[0]
        groups[order] = np.repeat(anchor_groups, np.diff(runs))
        is_repeated = groups != UNIQUE
        starts, lengths, groups = _merge_adjacent_ranges(
            starts[is_repeated], lengths[is_repeated], groups[is_repeated]
        )
        max_windows = np.where(groups == HOT, 1, PIECE_WINDOWS)
        piece_counts = -(-lengths // max_windows)
        run_idx = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
        offsets = concat_ranges(0, piece_counts) * max_windows[run_idx]
        return (
            starts[run_idx] + offsets,
            np.minimum(lengths[run_idx] - offsets, max_windows[run_idx]),
            groups[run_idx],
        )

    def _order(self, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return sort keys that order occurrences by document id, then by position if ``within_document``."""
        return (
            np.unique(doc_id, return_inverse=True)[1] << 32
        ) + start * self.matcher.within_document


def _has_earlier_occurrence(classes: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose class contains an element with a strictly smaller sort key."""
    min_keys = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_keys, classes, sort_keys)
    return sort_keys > min_keys[classes]


def _merge_adjacent_ranges(
    starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Merge consecutive ranges that are contiguous and share a label. Return their starts, lengths and labels."""
    labels = np.zeros(len(starts), bool) if labels is None else labels
    offsets = lengths_to_offsets(lengths)
    runs = run_offsets(starts - offsets[:-1], labels)
    return starts[runs[:-1]], np.diff(offsets[runs]), labels[runs[:-1]]


def _build_repeat_columns(
    slab: np.ndarray | int, position: np.ndarray, windows: np.ndarray
) -> dict[str, np.ndarray]:
    columns = {
        "slab": np.broadcast_to(slab, position.shape),
        "position": position,
        "windows": windows,
    }
    return {name: column.astype(np.int32) for name, column in columns.items()}
