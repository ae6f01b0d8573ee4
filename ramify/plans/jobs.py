"""Jobs over a workload folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the parquet tables ``seg_prepared``, ``seg_lines``,
``seg_points`` and ``export_files``. Every job reads whole tables and builds
one plan; nothing is collected to the driver except small, bounded helpers
(numbering bucket bounds). The three text exports write to ``target``, by
default a new folder beside the session's checkpoints, and return what they
wrote. Other jobs that write have a runner in :mod:`ramify.plans.pipelines`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ramify.operators import (ancestry, branches, changes, crossings, graph, ingest, numbering, pieces, points, profiles,
                              references, repairs, routes, segments, shapes, timelines, versions)
from ramify.plans import pipelines
from ramify.session import checkpoint_dir, store
from ramify.sources import clustered, tables, text_io


def _segment_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_set(tables.prepared(spark, tables_dir))


def _id_bounds(spark: SparkSession, tables_dir: str) -> list:
    """Numbering bucket bounds from the raw id column: a pruned scan, no shuffle."""
    raw = tables.prepared(spark, tables_dir).select("id")
    return numbering.key_bounds(raw, "id")


# Segment set, points and references -------------------------------------------------

def start_points(spark, tables_dir):
    """Each segment's start point, tagged 'from'."""
    return points.start_points(_segment_set(spark, tables_dir))


def end_points(spark, tables_dir):
    """Each segment's end point, tagged 'To'."""
    return points.end_points(_segment_set(spark, tables_dir))


def all_points(spark, tables_dir):
    """Start and end points of every segment in one tagged table."""
    return points.all_points(_segment_set(spark, tables_dir))


def daughter_slots(spark, tables_dir):
    """Id and the first three daughter slots, the narrow profiling layout."""
    return references.daughter_slots(_segment_set(spark, tables_dir), 3)


def explode_daughters(spark, tables_dir, slots: int = 3):
    """One (id, daughter) pair per nonzero slot value."""
    return references.explode_daughters(_segment_set(spark, tables_dir), slots)


def valid_edges(spark, tables_dir, slots: int = 3):
    """Reference pairs whose daughter exists, plus one marker per segment."""
    return references.valid_edges(_segment_set(spark, tables_dir), slots)


def valid_edges_narrow(spark, tables_dir):
    """The same reference cleaning run on the narrow slot layout."""
    return references.valid_edges_narrow(references.daughter_slots(_segment_set(spark, tables_dir), 3))


def pack_daughters(spark, tables_dir):
    """Valid daughters packed back into four sorted slots; overflowing ids dropped."""
    return references.pack_daughters(references.valid_edges(_segment_set(spark, tables_dir), 4), 4)


def dangling_references(spark, tables_dir):
    """Every daughter reference that names no segment, with its slot."""
    return references.dangling_references(_segment_set(spark, tables_dir))


def reference_anomalies(spark, tables_dir):
    """Segments with self references, repeats, gaps or dangling slots."""
    return references.reference_anomalies(_segment_set(spark, tables_dir))


def duplicate_segment_ids(spark, tables_dir):
    """Ids with several rows in the prepared table and their distinct versions."""
    return segments.duplicate_segment_ids(tables.prepared(spark, tables_dir))


def sort_by_id(spark, tables_dir):
    """The whole prepared table in ascending id order."""
    return segments.sort_by_id(tables.prepared(spark, tables_dir))


# Geometry ----------------------------------------------------------------------------

def parent_table(spark, tables_dir):
    """Each segment's geometric parents, ascending by id."""
    return points.parent_table(_segment_set(spark, tables_dir)).orderBy("id")


def find_parents(spark, tables_dir):
    """For each start row of the tagged point table, the ids ending at that point."""
    return points.find_parents(tables.points(spark, tables_dir))


def distinct_end_points(spark, tables_dir):
    """Distinct end points of the network."""
    return points.distinct_end_points(_segment_set(spark, tables_dir))


def shared_end_points(spark, tables_dir):
    """End points shared by two or more segments, with their ids."""
    return points.shared_end_points(_segment_set(spark, tables_dir))


def zero_length_segments(spark, tables_dir):
    """Segments whose start and end coincide."""
    return points.zero_length_segments(_segment_set(spark, tables_dir))


def roots_by_geometry(spark, tables_dir):
    """Segments whose start point is no segment's end point."""
    return profiles.roots_by_geometry(_segment_set(spark, tables_dir))


def multi_parent_segments(spark, tables_dir):
    """Segments with two or more geometric parents."""
    return profiles.multi_parent_segments(points.parent_table(_segment_set(spark, tables_dir)))


def parent_count_histogram(spark, tables_dir):
    """Segments per number of geometric parents."""
    return profiles.parent_count_histogram(_segment_set(spark, tables_dir))


def topology_mismatch(spark, tables_dir):
    """Parent-child pairs found by references or by geometry, but not both."""
    return profiles.topology_mismatch(_segment_set(spark, tables_dir))


# Profiles ----------------------------------------------------------------------------

def order_histogram(spark, tables_dir):
    """Segments per order value."""
    return profiles.order_histogram(_segment_set(spark, tables_dir))


def daughter_histogram(spark, tables_dir):
    """Segments per number of daughters listed in the first three slots."""
    return profiles.daughter_histogram(_segment_set(spark, tables_dir), 3)


def daughter_histogram_clean(spark, tables_dir):
    """Segments per number of valid daughters after cleaning."""
    cleaned, _ = pipelines.clean_network(tables.prepared(spark, tables_dir), 3)
    return profiles.daughter_histogram(cleaned, 4)


def filter_by_daughter_count(spark, tables_dir, k: int = 0):
    """Segments listing exactly k daughters (k=0: the leaves)."""
    return profiles.filter_by_daughter_count(_segment_set(spark, tables_dir), k)


def order_by_daughter_count(spark, tables_dir):
    """Segments per order and number of listed daughters."""
    return profiles.order_by_daughter_count(_segment_set(spark, tables_dir))


def largest_networks(spark, tables_dir, k: int = 10):
    """The k networks with the most segments."""
    return profiles.largest_networks(_segment_set(spark, tables_dir), k)


def network_summary(spark, tables_dir):
    """Per network: segments, leaves, branch points, roots, dangling references, end points."""
    return profiles.network_summary(_segment_set(spark, tables_dir))


def approx_distinct_end_points(spark, tables_dir):
    """HyperLogLog estimate of the distinct end points."""
    return profiles.approx_distinct_end_points(_segment_set(spark, tables_dir))


def approx_points_per_network(spark, tables_dir):
    """HyperLogLog estimate of distinct end points per network."""
    return profiles.approx_points_per_network(_segment_set(spark, tables_dir))


# Numbering and pipelines ---------------------------------------------------------------

def number_end_nodes(spark, tables_dir):
    """End points numbered 2..N+1 in id order."""
    return numbering.number_end_nodes(_segment_set(spark, tables_dir), _id_bounds(spark, tables_dir))


def append_end_node(spark, tables_dir):
    """Segments sorted by id with their end node appended."""
    return numbering.append_end_node(_segment_set(spark, tables_dir), _id_bounds(spark, tables_dir))


def attach_start_node(spark, tables_dir):
    """Segments with the start node looked up from the numbered end points."""
    s = _segment_set(spark, tables_dir)
    return numbering.attach_start_node(s, numbering.number_end_nodes(s, _id_bounds(spark, tables_dir)))


def node_dictionary(spark, tables_dir):
    """Distinct end points labelled @1, @2, ... in text order."""
    return numbering.node_dictionary(_segment_set(spark, tables_dir))


def clean_network(spark, tables_dir, slots: int = 3):
    """Segments with dangling daughters removed and slots repacked, by id."""
    return pipelines.clean_network(tables.prepared(spark, tables_dir), slots)[0]


def number_network(spark, tables_dir):
    """Segments with start and end nodes, by id."""
    return pipelines.number_network(tables.prepared(spark, tables_dir), _id_bounds(spark, tables_dir))[0]


def build_network(spark, tables_dir):
    """The full preparation: cleaned and numbered network, by id."""
    return pipelines.build_network(tables.prepared(spark, tables_dir), 3, _id_bounds(spark, tables_dir))[0]


def node_degrees(spark, tables_dir):
    """Out- and in-degree of every node of the numbered network."""
    return profiles.node_degrees(number_network(spark, tables_dir))


def _target(spark, target: str | None) -> str:
    return target or f"{checkpoint_dir(spark)}/export-{uuid.uuid4()}"


def _line_id():
    return F.substring_index("line", "\t", 1).cast("bigint").alias("id")


def export_network_by_folder(spark, tables_dir, target: str | None = None):
    """Write the built network as text, a folder per network; returns (folder, id, line) as written."""
    path = text_io.write_network_by_folder(build_network(spark, tables_dir), _target(spark, target))
    return text_io.read_tagged(spark, [path]).select("folder", _line_id(), "line")


def write_segments_tsv(spark, tables_dir, target: str | None = None):
    """Write the prepared table as tab-separated text; returns the lines as written."""
    rows = tables.spread(tables.prepared(spark, tables_dir))
    return text_io.read_lines(spark, text_io.write_segments_tsv(rows, _target(spark, target))).select("line")


def write_sorted_shards(spark, tables_dir, n: int = 8, target: str | None = None):
    """Write the segment set in n files of consecutive id ranges; returns (shard, id, line) as written."""
    path = text_io.write_sorted_shards(_segment_set(spark, tables_dir), _target(spark, target), n)
    return text_io.read_lines(spark, path).select(F.col("part").alias("shard"), _line_id(), "line")


# Ingest and deliveries -----------------------------------------------------------------

def read_raw_export(spark, tables_dir):
    """Export lines split into 25 positional text fields and the overflow."""
    return ingest.read_raw_export(tables.lines(spark, tables_dir))


def tag_by_folder(spark, tables_dir):
    """Each export line with the folder of its delivered file."""
    return ingest.tag_by_folder(tables.lines(spark, tables_dir), tables.manifest(spark, tables_dir))


def trim_export(spark, tables_dir):
    """Export lines trimmed to the 16-field prepared text layout."""
    return ingest.trim_export(tables.lines(spark, tables_dir))


def cast_to_float(spark, tables_dir):
    """Trimmed lines with every field in the shortest float32 spelling."""
    return ingest.cast_to_float(ingest.trim_export(tables.lines(spark, tables_dir)))[0]


def ingest_export(spark, tables_dir):
    """Valid, typed segment rows from the export lines."""
    return ingest.ingest_export(tables.lines(spark, tables_dir))


def quarantined_lines(spark, tables_dir):
    """Export lines rejected by validation, with the reason."""
    return ingest.quarantined_lines(tables.lines(spark, tables_dir))


def file_audit(spark, tables_dir):
    """Per delivered file: declared versus received lines and counts per outcome."""
    return ingest.file_audit(tables.manifest(spark, tables_dir), tables.lines(spark, tables_dir))


def merge_export_updates(spark, tables_dir):
    """The latest version of every id, by arrival order of listed files."""
    return versions.merge_export_updates(ingest.ingest_export(tables.lines(spark, tables_dir)),
                                         tables.manifest(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    """Paths delivered more than once and whether the copies repeat exactly."""
    return versions.duplicate_deliveries(tables.manifest(spark, tables_dir), tables.lines(spark, tables_dir))


def segment_version_history(spark, tables_dir):
    """Ids delivered in several versions, with first and last arrival."""
    return versions.segment_version_history(ingest.ingest_export(tables.lines(spark, tables_dir)),
                                            tables.manifest(spark, tables_dir))


def build_network_from_export(spark, tables_dir):
    """Ingest, latest versions, cleaning and numbering from the export lines."""
    lines = tables.lines(spark, tables_dir)
    return pipelines.build_network_from_export(lines, tables.manifest(spark, tables_dir))[0]


# Graph analyses ------------------------------------------------------------------------

def reference_components(spark, tables_dir):
    """Connected components of the daughter-reference graph."""
    return graph.reference_components(_segment_set(spark, tables_dir))


def geometry_components(spark, tables_dir):
    """Connected components of the geometric graph."""
    return graph.geometry_components(_segment_set(spark, tables_dir))


def depth_from_root(spark, tables_dir):
    """Number of daughter links from the nearest top segment."""
    return graph.depth_from_root(_segment_set(spark, tables_dir))


def subtree_size(spark, tables_dir):
    """Distinct segments downstream of each segment."""
    return graph.subtree_size(_segment_set(spark, tables_dir))


def strahler_order(spark, tables_dir):
    """Strahler order recomputed from the daughter tree, compared with ord."""
    return graph.strahler_order(_segment_set(spark, tables_dir))


def reference_cycles(spark, tables_dir):
    """Segments on cycles of daughter references, with the cycle's smallest id."""
    return graph.reference_cycles(_segment_set(spark, tables_dir))


def path_length_to_root(spark, tables_dir):
    """Geometric length from each segment up its chosen-parent chain."""
    return graph.path_length_to_root(_segment_set(spark, tables_dir))


def network_depth_profile(spark, tables_dir):
    """Greatest and mean depth of each network, and its segments that no top reaches."""
    return graph.depth_profile(_segment_set(spark, tables_dir))


def segment_history(spark, tables_dir):
    """Every version of each segment with the period it was in force."""
    prepared = ingest.ingest_export(tables.lines(spark, tables_dir))
    return versions.segment_history(prepared, tables.manifest(spark, tables_dir))


def orphan_daughters_by_file(spark, tables_dir):
    """Per delivered file, the daughter references that point at no segment."""
    prepared = ingest.ingest_export(tables.lines(spark, tables_dir))
    return versions.orphan_daughters_by_file(prepared, tables.manifest(spark, tables_dir))


def branching_ratios(spark, tables_dir):
    """Branches per Strahler order, their mean length and the ratio to the next order."""
    return branches.branching_ratios(_segment_set(spark, tables_dir))


def simplify_network(spark, tables_dir):
    """Every unbranched run of segments merged into one."""
    return branches.simplify_network(_segment_set(spark, tables_dir))


def broken_joins(spark, tables_dir, within: float = 0.25):
    """Latest segments that narrowly miss the end of their parent."""
    return points.broken_joins(merge_export_updates(spark, tables_dir), within)


def references_as_of(spark, tables_dir):
    """Every delivered daughter reference with the version of its daughter in force at that moment."""
    prepared = ingest.ingest_export(tables.lines(spark, tables_dir))
    return timelines.references_as_of(prepared, tables.manifest(spark, tables_dir))


def length_quantiles(spark, tables_dir, target: str | None = None):
    """Length quantiles per order and month, from summaries per month of arrival stored as a table."""
    manifest = tables.manifest(spark, tables_dir)
    summaries = timelines.length_summaries(ingest.ingest_export(tables.lines(spark, tables_dir)), manifest)
    path = text_io.write_table(summaries, _target(spark, target))
    return timelines.length_quantiles(spark.read.parquet(path), manifest)


def point_graph(spark, tables_dir):
    """The network as a true graph: an edge per segment between the nodes at its two points."""
    return numbering.point_graph(_segment_set(spark, tables_dir))[1]


def repair_network(spark, tables_dir):
    """The latest network with broken joins closed and bad daughter references dropped."""
    return repairs.repair_network(merge_export_updates(spark, tables_dir))


def _before_and_after(spark, tables_dir, since: str) -> tuple[DataFrame, DataFrame]:
    """The latest versions without the files received from ``since`` on, and with them."""
    prepared, manifest = store(ingest.ingest_export(tables.lines(spark, tables_dir))), tables.manifest(spark, tables_dir)
    before = manifest.where(F.col("received_at") < F.lit(since).cast("timestamp"))
    return versions.merge_export_updates(prepared, before), versions.merge_export_updates(prepared, manifest)


def affected_segments(spark, tables_dir, since: str = "2026-01-01 00:00:00+00:00"):
    """Segments whose daughter or parent list changed through the files received from ``since`` on."""
    return repairs.affected_segments(*_before_and_after(spark, tables_dir, since))


def changed_subtrees(spark, tables_dir, since: str = "2026-01-01 00:00:00+00:00"):
    """Branches that the files received from ``since`` on changed, by their topmost changed segment."""
    return changes.changed_subtrees(*_before_and_after(spark, tables_dir, since))


def duplicate_branches(spark, tables_dir):
    """Segments grouped by the shape of the branch below them."""
    return shapes.duplicate_branches(_segment_set(spark, tables_dir))


def route_lengths(spark, tables_dir):
    """Shortest distance of every point from the places where the network begins."""
    return routes.route_lengths(_segment_set(spark, tables_dir))


def split_network(spark, tables_dir, size: int = 500):
    """The network in connected pieces of at most ``size`` segments."""
    return pieces.split_network(_segment_set(spark, tables_dir), size)


def common_ancestor(spark, tables_dir):
    """For segments that end at one point, where upstream their lines part."""
    s = graph.narrow_copy(_segment_set(spark, tables_dir), "ex", "ey", "ez", "d1", "d2", "d3", "d4")
    return ancestry.common_ancestor(s, ancestry.pairs_ending_together(s))


def crossing_segments(spark, tables_dir):
    """Segments that cross or touch without sharing an end."""
    return crossings.crossing_segments(_segment_set(spark, tables_dir))


def clustered_export(spark, tables_dir, n: int = 64, target: str | None = None):
    """Write the segment set by place in n files; returns each segment's file with the file's bounds."""
    path = clustered.write_clustered(_segment_set(spark, tables_dir), _target(spark, target), n)
    placed = spark.read.parquet(f"{path}/segments").select("id", "file")
    return placed.join(F.broadcast(spark.read.parquet(f"{path}/bounds")), "file").select("id", "file", *clustered.BOUNDS)
