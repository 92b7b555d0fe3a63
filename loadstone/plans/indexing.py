"""Build, incrementally update and search the stored inverted index.

A build writes the term counts and postings of all documents. An update writes only signed deltas: -1 for a changed
document's old version and +1 for its new one. Readers sum the deltas; term filters are pushed down to every scan, so a
search still reads only its query terms. Each build or update writes a *part* to a new folder, which becomes visible
once the small field statistics table references it. A failed build or update therefore leaves the index unchanged.
"""

import copy
import operator
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadstone.common import files
from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.scratch import materialize, materialize_observing, scratch_scope
from loadstone.operators import analysis, term_index
from loadstone.operators.keying import KeyedDocuments, key_by_scores
from loadstone.operators.relevance import compute_posting_score, score_postings
from loadstone.operators.search import Clause
from loadstone.operators.term_index import TERM
from loadstone.operators.workload import Workload
from loadstone.plans.incremental import merge_lines
from loadstone.plans.maintenance import delete_where
from loadstone.schema import SEARCH_FIELDS, is_text_field
from loadstone.sources.collection import Collection
from loadstone.sources.table import Commit, Table

_PART_TABLES = ("counts", "postings", "terms", "lengths")


def _union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


class InvertedIndex:
    """An inverted index stored in ``folder``: postings and terms partitioned by field, plus field statistics."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._parts_folder = f"{folder}/parts"
        self._fields = Table(spark, f"{folder}/fields")
        self._pinned: Commit | None = None
        self._lang: str | None = None

    def snapshot(self) -> Self:
        """Return a snapshot for reading, pinned to the current commit and unaffected by later updates."""
        pinned = copy.copy(self)
        pinned._pinned = self._head()
        return pinned

    @property
    def indexed_fields(self) -> list[str]:
        """The indexed fields, including those with no terms."""
        return self._head().properties.get("fields", [])

    @property
    def parts(self) -> dict[str, int]:
        """Row counts by part name, with the last build first and then its updates. Empty before the first build."""
        return dict(self._head().properties.get("parts", {}))

    @scratch_scope()
    def build(
        self, documents: DataFrame, fields: Sequence[str] = SEARCH_FIELDS
    ) -> None:
        """Index ``documents``, tokenising them once. Each file holds one term range, so lookups can skip files."""
        counts = self._term_counts(documents, fields).withColumn("sign", F.lit(1))
        self._add_part({}, counts, fields=list(fields), lang=self._lang)

    @scratch_scope()
    def update(self, documents: DataFrame, changed: DataFrame) -> None:
        """Reindex each ``id`` in ``changed`` from ``documents``, treating ids missing from ``documents`` as deleted.

        Only these documents are analysed and only net changes are written, so updates are idempotent. Recent update
        parts of similar or smaller size are merged into the new part to keep the part count low.
        """
        count_tables = self._tables("counts")
        index_lang = self._head().properties["lang"]
        if index_lang != self._lang:
            raise ValueError(
                f"the index was built with the word lists of {index_lang}, not those of {self._lang}"
            )
        fields = self.indexed_fields
        changed_ids = materialize_with_size(changed.select("id").distinct())

        def build_retractions(counts: Table) -> DataFrame:
            affected_files = counts.files_of(
                lookup(counts.locate(), changed_ids, ["id"], "semi")
            )
            return lookup(
                counts.read_parts(affected_files), changed_ids, ["id"], "semi"
            ).withColumn("sign", -F.col("sign"))

        new_counts = self._term_counts(
            lookup(documents, changed_ids, ["id"], "semi"), fields
        ).withColumn("sign", F.lit(1))
        signed_counts = _union_tables(
            [new_counts, *map(build_retractions, count_tables)]
        )
        deltas, row_count = materialize_observing(
            term_index.net_changes(signed_counts), F.count("*")
        )
        if not row_count:
            return
        retained_parts, deltas_to_merge = self.parts, []
        while (
            len(retained_parts) > 1
            and retained_parts[next(reversed(retained_parts))] <= 2 * row_count
        ):
            part, part_row_count = retained_parts.popitem()
            deltas_to_merge.append(self._table(part, "counts").read())
            row_count += part_row_count
        self._add_part(
            retained_parts,
            (
                term_index.net_changes(_union_tables([deltas, *deltas_to_merge]))
                if deltas_to_merge
                else deltas
            ),
        )

    def compact(self) -> None:
        """Merge the build and all updates into one part so reads are plain scans again. No text is reanalysed."""
        if len(count_tables := self._tables("counts")) > 1:
            self._add_part(
                {}, term_index.net_changes(_union_tables(map(Table.read, count_tables)))
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced part folders, which the caller can delete once no jobs are running."""
        unused = set(files.list_names(self._spark, self._parts_folder)) - set(
            self.parts
        )
        return [f"{self._parts_folder}/{name}" for name in sorted(unused)]

    def postings(
        self, fields: Sequence[str] | None = None, term_filter: Column | bool = True
    ) -> DataFrame:
        """Return ``field``, ``term``, ``id``, ``tf`` and ``field_len``, optionally filtered by field and term."""
        parts = [
            table.read(fields).where(F.lit(term_filter))
            for table in self._tables("postings")
        ]
        if len(parts) == 1:
            return parts[0].drop("sign")
        # Term counts can't be pruned by field or term, so they are only useful for full scans.
        base_counts = (
            self._tables("counts")[0].read()
            if fields is None and term_filter is True
            else None
        )
        return term_index.apply_posting_changes(parts, base_counts)

    def terms(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return ``field``, ``term`` and ``doc_freq``, optionally filtered by field."""
        base_terms, *deltas = (table.read(fields) for table in self._tables("terms"))
        merged_terms = (
            _union_tables([base_terms, *deltas])
            .groupBy(*TERM)
            .agg(F.sum("doc_freq").alias("doc_freq"))
        )
        return merged_terms.where(F.col("doc_freq") > 0) if deltas else base_terms

    def field_statistics(self) -> DataFrame:
        """Return each ``field`` with the number of ``documents`` that have terms in it and their ``mean_length``."""
        mean_length = (F.col("total_length") / F.col("documents")).alias("mean_length")
        return self._fields.read_parts(self._head().folders).select(
            "field", "documents", mean_length
        )

    def read(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return the postings joined with their term's ``doc_freq``, optionally filtered by field."""
        snapshot = self.snapshot()
        terms = (
            materialize_with_size(snapshot.terms(fields))
            if len(snapshot.parts) > 1
            else snapshot.terms(fields)
        )
        return lookup(snapshot.postings(fields), terms, TERM, "inner")

    def search(self, clauses: Sequence[Clause]) -> DataFrame:
        """Return ``id`` and BM25 ``score`` of one request's matches, reading only the postings of its terms."""
        fields = [clause.field for clause in clauses]
        if not fields:
            raise ValueError("a search of the index needs at least one clause")
        self._require(fields)
        snapshot = self.snapshot()
        term_filter = reduce(operator.or_, (clause.is_own_term() for clause in clauses))
        # Safe to broadcast: there is at most one row of statistics per clause.
        statistics = F.broadcast(
            snapshot.terms(fields)
            .where(term_filter)
            .join(snapshot.field_statistics(), "field")
        )
        return score_postings(
            snapshot.postings(fields, term_filter).join(statistics, TERM), clauses
        )

    def prepare(self, requests: DataFrame, documents: DataFrame) -> Workload:
        """Prepare a workload for the indexed ``documents`` from the postings, without reading any text."""
        self._require(SEARCH_FIELDS)
        return Workload(requests, documents, keyer=self.snapshot()._key)

    def _head(self) -> Commit:
        return self._pinned or self._fields.head()

    def _table(self, part: str, name: str) -> Table:
        return Table(self._spark, f"{self._parts_folder}/{part}/{name}")

    def _tables(self, name: str) -> list[Table]:
        if not (parts := self.parts):
            raise FileNotFoundError(f"no index has been built in {self._parts_folder}")
        return [self._table(part, name) for part in parts]

    def _add_part(
        self, retained_parts: dict[str, int], signed_counts: DataFrame, **properties
    ) -> None:
        """Write signed term counts and derived tables as a new part, then commit it along with ``retained_parts``."""
        part = uuid.uuid4().hex
        observation = Observation()
        counts, postings, terms, lengths = (
            self._table(part, name) for name in _PART_TABLES
        )
        counts.replace(signed_counts.observe(observation, F.count("*").alias("rows")))
        signed_postings = (
            term_index.compute_net_postings(counts.read())
            if retained_parts
            else term_index.postings(counts.read())
        )
        postings.replace(term_index.sort_postings(signed_postings), "field")
        terms.replace(
            postings.read().groupBy(*TERM).agg(F.sum("sign").alias("doc_freq")), "field"
        )
        lengths.replace(term_index.aggregate_field_lengths(counts.read()))

        parts = retained_parts | {part: observation.get["rows"]}
        lengths_by_field = _union_tables(
            self._table(name, "lengths").read() for name in parts
        ).groupBy("field")
        totals = lengths_by_field.agg(
            *(F.sum(name).alias(name) for name in ("documents", "total_length"))
        )
        properties = self._head().properties | properties | {"parts": parts}
        self._fields.replace(
            totals.where(F.col("documents") > 0), properties=properties
        )

    def _require(self, fields: Sequence[str]) -> None:
        if missing_fields := set(fields) - set(self.indexed_fields):
            raise ValueError(
                f"the index covers {self.indexed_fields}, but not {sorted(missing_fields)}"
            )

    def _key(
        self, clauses: DataFrame, documents: DataFrame, retained_columns: Sequence[str]
    ) -> KeyedDocuments:
        terms = materialize(
            self._index_terms(clauses.select("key", F.inline("clause")))
        )
        statistics = terms.join(self.terms(), TERM).join(
            self.field_statistics(), "field"
        )
        scored = lookup(
            self.postings(), materialize_with_size(statistics), TERM, "inner"
        ).withColumn("score", compute_posting_score())
        return key_by_scores(
            clauses.join(terms, "key", "semi"), documents, retained_columns, scored
        )

    def _term_counts(self, documents: DataFrame, fields: Sequence[str]) -> DataFrame:
        return term_index.compute_term_counts(documents, fields)

    def _index_terms(self, terms: DataFrame) -> DataFrame:
        """Map query terms (``key``, ``field``, ``term``) to the index terms to look up."""
        return terms


class AnalyzedIndex(InvertedIndex):
    """An index that analyses text fields, and workload query terms for them, with the word lists in ``conf``.

    Clauses containing only stop words are dropped, and a clause with synonyms matches if any of them is present.
    ``search`` does not analyse its terms, so they must already be in their indexed form.
    """

    def __init__(
        self, spark: SparkSession, folder: str, conf: DataFrame, lang: str = "en"
    ):
        super().__init__(spark, folder)
        self._lists = analysis.WordLists.read(conf)
        self._lang = lang

    def _term_counts(self, documents: DataFrame, fields: Sequence[str]) -> DataFrame:
        counts = []
        if text_fields := [field for field in fields if is_text_field(field)]:
            counts.append(
                analysis.analyzed_term_counts(
                    documents, text_fields, self._lang, self._lists
                )
            )
        if non_text_fields := [field for field in fields if not is_text_field(field)]:
            counts.append(term_index.compute_term_counts(documents, non_text_fields))
        return _union_tables(counts)

    def _index_terms(self, terms: DataFrame) -> DataFrame:
        is_text_term = (
            F.col("field")
            .isin([field for field in self.indexed_fields if is_text_field(field)])
            .eqNullSafe(True)
        )
        text_terms = terms.where(is_text_term).select(
            F.struct("key", "field"), F.lit(self._lang), "term"
        )
        analyzed = (
            analysis.analyze(text_terms.toDF("id", "lang", "text"), self._lists)
            .select("id.*", "stem")
            .distinct()
        )
        return terms.where(~is_text_term).union(analyzed)


@scratch_scope()
def merge_and_index(
    lines: DataFrame, collection: Collection, index: InvertedIndex
) -> None:
    """Merge document files into a collection and update its index. Safe to retry after a failure."""
    changed = merge_lines(lines, collection)
    index.update(collection.read(), changed)


@scratch_scope()
def delete_and_index(
    condition: Column, collection: Collection, index: InvertedIndex
) -> None:
    """Delete the documents matching ``condition`` from a collection and its index.

    The index is updated first, so a retry after a failure can still find the documents in the collection.
    """
    documents = collection.read()
    should_delete = condition.eqNullSafe(True)
    index.update(documents.where(~should_delete), documents.where(should_delete))
    delete_where(collection, condition)
