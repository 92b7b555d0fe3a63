"""Parse a collection's configuration files into DataFrames.

Every reader takes ``conf``: the lines of a configuration directory as ``file_name``, ``line_no`` and
``line``, as returned by ``text_files.read_lines``. Files are matched by name in any subdirectory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.numbers import is_finite
from loadstone.functions.text import substring_after, strip

# An XML file is parsed as a single string, so its size is capped.
MAX_XML_LINES = 1_000_000

_ELEVATION_XML_SCHEMA = "query array<struct<_text: string, doc: array<struct<_id: string, _exclude: string>>>>"


def _base_name() -> Column:
    return F.substring_index("file_name", "/", -1)


def file_lines(conf: DataFrame, name: str) -> DataFrame:
    """Return the lines of the file ``name``."""
    return conf.where(
        (F.col("file_name") == name) | F.col("file_name").endswith(f"/{name}")
    )


def _read_xml_text(conf: DataFrame, name: str) -> DataFrame:
    """Concatenate an XML file's lines into one ``text`` row, since hand-edited elements may span lines."""
    size_error = F.raise_error(f"{name} has more than {MAX_XML_LINES} lines")
    line = (
        F.when(F.col("line_no") > MAX_XML_LINES, size_error)
        .otherwise(F.col("line"))
        .alias("line")
    )
    lines = F.array_sort(F.collect_list(F.struct("line_no", line)))["line"]
    return (
        file_lines(conf, name)
        .groupBy("file_name")
        .agg(strip(F.array_join(lines, "\n")).alias("text"))
    )


def _entries(lines: DataFrame) -> DataFrame:
    """Add the trimmed, lowercased line as ``entry``, and filter out blank lines and comments."""
    entry = F.col("entry")
    return lines.withColumn("entry", F.lower(strip("line"))).where(
        (entry != "") & ~entry.startswith("#")
    )


def _read_language_entries(conf: DataFrame, *prefixes: str) -> DataFrame:
    """Return the entries of all ``<prefix>_<lang>.txt`` files, with their ``lang``."""
    pattern = rf"^(?:{'|'.join(prefixes)})_(.*)\.txt\z"
    lines = conf.where(_base_name().rlike(pattern)).withColumn(
        "lang", F.regexp_extract(_base_name(), pattern, 1)
    )
    return _entries(lines)


def elided_articles(conf: DataFrame) -> DataFrame:
    """Return ``lang`` and ``token`` for the words that are dropped before an apostrophe."""
    return _read_language_entries(conf, "contractions").select(
        "lang", F.col("entry").alias("token")
    )


def stop_words(conf: DataFrame) -> DataFrame:
    """Return ``lang`` and ``token`` for stop words and hyphenation fragments."""
    words = F.regexp_extract_all(F.substring_index("entry", "|", 1), F.lit(r"\S+"), 0)
    return _read_language_entries(conf, "stopwords", "hyphenations").select(
        "lang", F.explode(words).alias("token")
    )


def read_protected_words(conf: DataFrame) -> DataFrame:
    """Return the distinct ``token`` values that are protected from stemming."""
    return (
        _entries(file_lines(conf, "protwords.txt"))
        .select(F.col("entry").alias("token"))
        .distinct()
    )


def stem_dictionary(conf: DataFrame) -> DataFrame:
    """Parse tab-separated word/stem pairs into ``lang``, ``token`` and ``stem``, keeping each word's first entry."""
    parts = F.split("entry", "\t")
    pairs = _read_language_entries(conf, "stemdict").where(F.size(parts) == 2)
    return pairs.groupBy("lang", F.get(parts, 0).alias("token")).agg(
        F.min_by(F.get(parts, 1), "line_no").alias("stem")
    )


def synonyms(conf: DataFrame) -> DataFrame:
    """Return each ``token`` with the distinct ``synonyms`` that it maps to across all rules.

    ``a, b => c d`` maps ``a`` and ``b`` to just ``c`` and ``d``; ``a, b`` maps each of them to both.
    """

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"[^,\s]+"), 0)

    entry = F.col("entry")
    rules = _entries(file_lines(conf, "synonyms.txt")).select(
        F.explode(extract_words(F.substring_index(entry, "=>", 1))).alias("token"),
        extract_words(F.coalesce(substring_after(entry, "=>"), entry)).alias("targets"),
    )
    pairs = rules.select("token", F.explode("targets").alias("target"))
    return pairs.groupBy("token").agg(
        F.sort_array(F.collect_set("target")).alias("synonyms")
    )


def read_user_dictionary(conf: DataFrame) -> DataFrame:
    """Return ``lang``, ``surface``, ``segments`` and ``stopped`` (whether the part of speech is a stop tag).

    A valid line of ``userdict_<lang>.txt`` is ``surface,segments,readings,tag`` with one reading per segment.
    The first valid line per surface form is kept. ``stoptags_<lang>.txt`` lists the tags of the words to drop.
    """
    parts = F.split("entry", ",")
    n_segments, n_readings = (
        F.regexp_count(F.get(parts, position), F.lit(r"\S+")) for position in (1, 2)
    )
    is_valid = (
        (F.size(parts) == 4)
        & (F.get(parts, 0) != "")
        & (n_segments > 0)
        & (n_segments == n_readings)
    )
    entries = _read_language_entries(conf, "userdict").where(is_valid)
    deduped = entries.groupBy("lang", F.get(parts, 0).alias("surface")).agg(
        F.min_by(parts, "line_no").alias("cells")
    )
    tags = _read_language_entries(conf, "stoptags").select(
        "lang", F.col("entry").alias("tag"), F.lit(True).alias("stopped")
    )
    tagged = deduped.withColumn("tag", F.get("cells", 3)).join(
        tags.distinct(), ["lang", "tag"], "left"
    )
    segments = F.regexp_extract_all(F.get("cells", 1), F.lit(r"\S+"), 0).alias(
        "segments"
    )
    return tagged.select(
        "lang", "surface", segments, F.col("stopped").isNotNull().alias("stopped")
    )


def read_currency_rates(conf: DataFrame) -> DataFrame:
    """Return the last positive, finite ``rate`` listed for each ``source`` and ``target`` currency pair."""
    rate_xpath = "//rate[@from and @to and @rate]"
    attributes = {"source": "from", "target": "to", "rate": "rate"}
    entries = F.arrays_zip(
        *(
            F.xpath("text", F.lit(f"{rate_xpath}/@{attribute}")).alias(name)
            for name, attribute in attributes.items()
        )
    )
    rates = _read_xml_text(conf, "currency.xml").select(
        F.posexplode(entries).alias("position", "listed")
    )
    rate = F.col("listed.rate").try_cast("double")
    valid_rates = rates.where((rate > 0) & is_finite(rate))
    return valid_rates.groupBy("listed.source", "listed.target").agg(
        F.max_by(rate, "position").alias("rate")
    )


def read_elevation_rules(conf: DataFrame) -> DataFrame:
    """Return ``query_text``, ``id``, ``excluded`` and ``mention``, a sort key that orders rules by first occurrence.

    A query without documents has one row with a null id.
    """
    parsed = F.from_xml(
        "text",
        _ELEVATION_XML_SCHEMA,
        {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"},
    )
    queries = _read_xml_text(conf, "elevate.xml").select(
        F.posexplode(parsed["query"]).alias("query_no", "query")
    )
    query_docs = queries.select(
        F.col("query._text").alias("query_text"),
        "query_no",
        F.posexplode_outer("query.doc").alias("doc_no", "doc"),
    )
    return (
        query_docs.where(F.col("query_text").isNotNull())
        .groupBy("query_text", F.col("doc._id").alias("id"))
        .agg(
            F.bool_or(F.col("doc._exclude").eqNullSafe("true")).alias("excluded"),
            F.min(F.struct("query_no", "doc_no")).alias("mention"),
        )
    )
