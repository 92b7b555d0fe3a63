"""Tokenization and stemming: dictionary-based segmentation for Japanese, and light suffix stripping for other languages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.operators.analysis import override_stems, tokenize
from loadstone.sources import config

UNSPACED_LANGUAGES = ("ja",)
# Per-language (pattern, replacement) pairs, applied in order to the end of a word.
# A leading ``(?<=...)`` lookbehind enforces a minimum stem length.
SUFFIX_STRIPPING_STEPS = {
    "ca": [("(?<=...)s", ""), ("(?<=...)[aeo]", ""), ("(?<=...)s", "")],
    "de": [("(?<=...)[ns]", ""), ("(?<=...)e[mnr]?", ""), ("(?<=...)e?[ns]", "")],
    "en": [
        ("(?<=..[^su])s", ""),
        ("^([^aeiouy]*+[aeiouy].*)(?:(?<!e)ed|ing)", "$1"),
        ("^([^aeiouy]*+[aeiouy]++[^aeiouy].*ee)d", "$1"),
        ("(?<=..)e", ""),
        (r"([^aeious\d])\1", "$1"),
        ("(?<=.[^aeiou])y", "i"),
    ],
    "es": [("(?<=...)s", ""), ("(?<=...)[aeo]", ""), ("(?<=...)s", "")],
    "fi": [("(?<=...)(?:(?:ss|st|ll|lt)[aä]|lle|ksi|[nt])", "")],
    "fr": [("(?<=...)[sx]", ""), ("(?<=...)(?:ée?|e[rz]?)", ""), ("(?<=...)[sx]", "")],
    "it": [("(?<=...)[aeio]", "")],
    "ja": [("(?<=...)ー", "")],
    "nl": [("(?<=...)(?:en?|s)", ""), ("(?<=...)s", ""), (r"([^aeiou\d])\1", "$1")],
}

# Text not covered by a dictionary entry is split at Unicode script boundaries.
_SCRIPT_RUN_PATTERN = r"\p{IsHan}+|\p{IsHiragana}+|[\p{IsKatakana}ー]+|[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー]+"


def _find_dictionary_matches(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the dictionary matches in each token as ``hits``, sorted by ``start`` and then longest first."""
    characters = F.posexplode(F.regexp_extract_all("token", F.lit("."), 0)).alias(
        "start", "initial"
    )
    entries = dictionary.withColumn("initial", F.substring("surface", 1, 1))
    candidates = lookup(
        tokens.select("*", characters), entries, ["lang", "initial"], "inner"
    )
    matches = candidates.where(
        F.substr("token", F.col("start") + 1, F.length("surface")) == F.col("surface")
    )
    words = F.when(F.col("stopped"), F.array()).otherwise(F.col("segments"))
    hit = F.struct(
        "start", (-F.length("surface")).alias("minus_length"), words.alias("words")
    )
    return matches.groupBy("id", "pos").agg(
        F.sort_array(F.collect_list(hit)).alias("hits")
    )


def segment_tokens(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Segment unspaced tokens into words, indexed by ``part``, using greedy left-to-right longest match.

    ``dictionary`` comes from ``config.read_user_dictionary``; entries whose part of speech is a stop tag are dropped.
    """

    def build_state(end: Column, words: Column) -> Column:
        return F.struct(end.alias("end"), words.alias("words"))

    def segment_up_to(acc: Column, end: Column) -> Column:
        unmatched_text = F.substr("token", acc["end"] + 1, end - acc["end"])
        return F.concat(
            acc["words"],
            F.regexp_extract_all(unmatched_text, F.lit(_SCRIPT_RUN_PATTERN), 0),
        )

    def consume_hit(acc: Column, hit: Column) -> Column:
        next_state = build_state(
            hit["start"] - hit["minus_length"],
            F.concat(segment_up_to(acc, hit["start"]), hit["words"]),
        )
        return F.when(hit["start"] < acc["end"], acc).otherwise(next_state)

    initial_state = build_state(F.lit(0), F.array()).cast(
        "struct<end: int, words: array<string>>"
    )
    words = F.aggregate(
        F.coalesce("hits", F.array()),
        initial_state,
        consume_hit,
        lambda acc: segment_up_to(acc, F.length("token")),
    )
    tokens_with_hits = tokens.join(
        _find_dictionary_matches(tokens, dictionary), ["id", "pos"], "left"
    )
    return tokens_with_hits.select(
        "id", "lang", "pos", F.posexplode(words).alias("part", "token")
    )


def strip_suffixes(token: Column, lang: Column) -> Column:
    """Strip inflectional suffixes using the ``SUFFIX_STRIPPING_STEPS`` for the token's language."""

    def apply_rule(word: Column, rule: tuple[str, str]) -> Column:
        return F.regexp_replace(word, rf"{rule[0]}\z", rule[1])

    stems = (
        F.when(lang == language, reduce(apply_rule, rules, token))
        for language, rules in SUFFIX_STRIPPING_STEPS.items()
    )
    return F.coalesce(*stems, token)


def _group_steps_by_language(rules: DataFrame) -> DataFrame:
    """Return each language's ordered ``steps``, each with its ``rules`` sorted longest suffix first."""
    rule = F.struct(
        F.length("ending").alias("length"), "ending", "replacement", "min_stem"
    )
    steps = rules.groupBy("lang_s", "step_no").agg(
        F.sort_array(F.collect_list(rule), asc=False).alias("rules")
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("step_no", "rules")))
    return steps.groupBy(F.col("lang_s").alias("lang")).agg(sorted_steps.alias("steps"))


def _apply_stemming_step(word: Column, step: Column) -> Column:
    """Replace the step's longest matching suffix that leaves at least ``min_stem`` characters of ``word``."""

    def get_stem_length(rule: Column) -> Column:
        return F.length(word) - rule["length"]

    matching_rules = F.filter(
        step["rules"],
        lambda rule: word.endswith(rule["ending"])
        & (get_stem_length(rule) >= rule["min_stem"]),
    )
    stems = F.transform(
        matching_rules,
        lambda rule: F.concat(F.left(word, get_stem_length(rule)), rule["replacement"]),
    )
    return F.coalesce(F.get(stems, 0), word)


def tokenize_texts(texts: DataFrame, conf: DataFrame) -> DataFrame:
    """Return ``id``, ``lang``, ``pos``, ``part`` and ``token``, segmenting unspaced languages with the user dictionary."""
    is_unspaced = F.col("lang").isin(*UNSPACED_LANGUAGES).eqNullSafe(True)
    segmented = segment_tokens(
        tokenize(texts.where(is_unspaced)), config.read_user_dictionary(conf)
    )
    return segmented.unionByName(
        tokenize(texts.where(~is_unspaced)).withColumn("part", F.lit(0))
    )


def with_stems(
    words: DataFrame, conf: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Add the ``stem`` of each ``lang`` and ``token``, and the ``rule`` that produced it.

    Protected words and the override dictionaries take precedence; ``rule`` is ``ending`` when neither applies and a
    suffix was changed. If given, ``rules`` (``lang_s``, ``step_no``, ``ending``, ``replacement``, ``min_stem``) replaces
    the built-in rules: each step in turn replaces its longest suffix that leaves at least ``min_stem`` characters.
    """
    with_overrides = override_stems(
        words, config.stem_dictionary(conf), config.read_protected_words(conf)
    )
    if rules is None:
        rule_based_stem = strip_suffixes(F.col("token"), F.col("lang"))
    else:
        with_overrides = lookup(
            with_overrides, _group_steps_by_language(rules), ["lang"]
        )
        rule_based_stem = F.coalesce(
            F.aggregate("steps", F.col("token"), _apply_stemming_step), "token"
        )
    has_no_override = F.col("rule") == "none"
    stemmed = with_overrides.withColumn(
        "stem", F.when(has_no_override, rule_based_stem).otherwise(F.col("stem"))
    )
    rule = F.when(
        has_no_override & (F.col("stem") != F.col("token")), "ending"
    ).otherwise(F.col("rule"))
    return stemmed.select(*words.columns, "stem", rule.alias("rule"))


def stem_words(texts: DataFrame, conf: DataFrame) -> DataFrame:
    """Return ``id``, ``lang``, ``pos``, ``part``, ``token``, ``stem`` and ``rule`` for every word in the texts."""
    return with_stems(tokenize_texts(texts, conf), conf)


def stem_vocabulary(texts: DataFrame, conf: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``lang`` and ``token`` with its ``occurrences``, ``stem`` and ``rule``.

    Tokens are aggregated first, so each is stemmed only once regardless of its frequency.
    """
    token_counts = (
        tokenize_texts(texts, conf)
        .groupBy("lang", "token")
        .agg(F.count("*").alias("occurrences"))
    )
    return with_stems(token_counts, conf, rules)
