"""A positional inverted index with exact phrase and proximity search, using only built-in DataFrame functions.

Postings are flat rows of ``term``, ``doc_id`` and ``position``. Posting lists are never collected and are
intersected by joining on document and position, so high-frequency terms do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import MaterializedTable, Workspace, document_texts
from chatlens.operators.lookups import reset_partitioning

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel term appended to every document. Its position equals the document's word count.
_END_MARKER = ""


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms, lowercasing only A-Z."""
    return F.transform(_extract_raw_words(text), _normalize_term)


class PositionalIndex:
    """A positional inverted index backed by Parquet postings at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(
            "term string, doc_id long, position int"
        ).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index every word of every document, or only the ``term`` values in ``vocabulary`` if provided."""
        tokens = document_texts(docs).select(
            "doc_id",
            F.posexplode(
                F.concat(_extract_raw_words(F.col("text")), F.array(F.lit(_END_MARKER)))
            ).alias("position", "word"),
        )
        postings = tokens.select(
            _normalize_term(F.col("word")).alias("term"), "doc_id", "position"
        )
        if vocabulary is not None:
            end_marker = docs.sparkSession.range(0, 1, 1, 1).select(
                F.lit(_END_MARKER).alias("term")
            )
            terms = Workspace(docs.sparkSession).store(
                vocabulary.select("term").unionByName(end_marker).distinct()
            )
            postings = postings.join(terms.lookup(), "term")
        postings.write.parquet(path)
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document, including those with no words."""
        end_markers = self.postings.where(F.col("term") == _END_MARKER)
        return end_markers.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as rows with a unique ``phrase_id`` and a ``terms`` array.

        Each phrase is anchored on its rarest term, and every other term must be within ``slop`` words of its expected
        position. Returns ``phrase_id``, ``doc_id``, the word offsets ``start`` and ``end`` (exclusive), and the
        maximum ``displacement`` of any term, which is 0 for an exact match. A phrase with no terms matches nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        workspace = Workspace(phrases.sparkSession)
        terms = workspace.store(self._rarest_first(phrases))
        rarest = terms.rows.where(F.col("rarity") == 1)
        anchor_matches = self.postings.join(terms.lookup(rarest), "term").select(
            "phrase_id", "doc_id", (F.col("position") - F.col("offset")).alias("origin")
        )

        # Intersect the two shortest posting lists first, then read the longer lists only for the candidate documents.
        second_rarest = terms.rows.where(F.col("rarity") == F.least(F.lit(2), "length"))
        rare_postings = self.postings.join(
            terms.lookup(second_rarest.select("term")), "term", "left_semi"
        )
        pair_matches = _intersect_postings(
            anchor_matches, terms, second_rarest, rare_postings, slop
        )
        candidates = workspace.store(
            pair_matches.select(anchor_matches.columns).distinct()
        )
        pruned_postings = self.postings.join(
            candidates.lookup(candidates.rows.select("doc_id")), "doc_id", "left_semi"
        )
        term_matches = _intersect_postings(
            candidates.rows, terms, terms.rows, pruned_postings, slop
        )

        group_keys = [*anchor_matches.columns, "length"]
        if slop:
            nearest_shift = F.min_by(
                "shift", 2 * F.abs("shift") + (F.col("shift") > 0).cast("int")
            )
            term_matches = term_matches.groupBy(*group_keys, "offset").agg(
                nearest_shift.alias("shift")
            )
        position = F.col("origin") + F.col("offset") + F.col("shift")
        matches = term_matches.groupBy(*group_keys).agg(
            F.count("*").alias("n_found"),
            F.min(position).alias("start"),
            (F.max(position) + 1).alias("end"),
            F.max(F.abs("shift")).alias("displacement"),
        )
        full_matches = matches.where(F.col("n_found") == F.col("length"))
        return full_matches.select(
            "phrase_id", "doc_id", "start", "end", "displacement"
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and ``rarity`` rank, where 1 is the least frequent."""
        terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = terms.join(
            reset_partitioning(self.postings.groupBy("term").count()), "term", "left"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return term_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")


def _intersect_postings(
    candidates: DataFrame,
    terms: MaterializedTable,
    query_terms: DataFrame,
    postings: DataFrame,
    slop: int,
) -> DataFrame:
    """Return one row per candidate and occurrence of a query term within ``slop`` words of its expected position."""
    probes = (
        candidates.join(terms.lookup(query_terms), "phrase_id")
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn("position", F.col("origin") + F.col("offset") + F.col("shift"))
    )
    return probes.join(postings, ["doc_id", "position", "term"], "left_semi")


def _extract_raw_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is equivalent only for ASCII words."""
    ascii_lower = F.when(F.octet_length(word) == F.length(word), F.lower(word))
    return F.coalesce(
        ascii_lower,
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(_END_MARKER),
    )
