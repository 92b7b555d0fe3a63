from collections import defaultdict

import pyarrow.parquet as pq

from loadstone.operators.morphology import stem_words
from loadstone.queries import text
from tests.comparison import assert_same_rows, collect_rows

TEXT_SCHEMA = "id string, lang string, text string"
# The dictionary entries are synthetic test data.
CONF_FILES = {
    "lang/userdict_ja.txt": [
        "# surface,segments,readings,tag",
        "東京大学,東京大学,too many readings,名詞",
        "東京,東京,トウキョウ,名詞",
        "東京大学,東京 大学,トウキョウ ダイガク,名詞",
        "大学院,大学院,ダイガクイン,名詞",
        "の,の,ノ,助詞",
    ],
    "lang/stoptags_ja.txt": ["助詞", "#名詞"],
    "lang/stemdict_en.txt": ["mice\tmouse"],
    "protwords.txt": ["news"],
}
INFLECTION_GROUPS = {
    "ca": ["gat gats gata gates", "casa cases"],
    "de": [
        "Kind Kindes Kinder Kindern",
        "Lehrer Lehrers Lehrern",
        "Haus Hauses",
        "klein kleine kleinen kleinem",
    ],
    "en": [
        *(
            "play plays played playing",
            "string strings stringed",
            "speed speeds speeding",
            "run runs running",
        ),
        *(
            "query queries queried querying",
            "class classes",
            "box boxes",
            "hope hopes hoped hoping",
            "bus buses",
        ),
        *(
            "agree agrees agreed agreeing",
            "succeed succeeds succeeded",
            "add adds added",
            "use uses used using",
        ),
        *(
            "try tries tried trying",
            "fall falls falling",
            "sing sings singing",
            "need needs needed",
        ),
    ],
    "es": ["gato gata gatos gatas", "ciudad ciudades", "país países"],
    "fi": ["talo talon talot talossa talosta talolle"],
    "fr": [
        "petit petite petits petites",
        "parler parle parlez parlé parlées",
        "gris grise grises",
    ],
    "it": ["ragazzo ragazza ragazzi ragazze"],
    "nl": ["boek boeken", "kat katten", "fiets fietsen", "tafel tafels"],
}


def test_japanese_is_segmented_by_longest_dictionary_match_then_by_script(
    frame, lines_of
):
    stems_df = stem_words(
        frame([("a", "ja", "東京大学院のサーバーです2台。大学院")], TEXT_SCHEMA),
        lines_of(CONF_FILES),
    )
    first_token_stems = ["東京", "大学", "院", "サーバ", "です", "2", "台"]
    expected = [
        *((0, part, stem) for part, stem in enumerate(first_token_stems)),
        (1, 0, "大学院"),
    ]
    assert (
        collect_rows(stems_df.select("pos", "part", "stem").orderBy("pos", "part"))
        == expected
    )


def test_dictionaries_take_precedence_over_language_suffix_rules(frame, lines_of):
    texts = [
        ("a", "en", "Queries query news mice class is"),
        ("b", "de", "Kindern"),
        ("c", None, "cats"),
        ("d", "en", None),
    ]
    assert_same_rows(
        stem_words(frame(texts, TEXT_SCHEMA), lines_of(CONF_FILES)).select(
            "token", "stem", "rule"
        ),
        [
            ("queries", "queri", "ending"),
            ("query", "queri", "ending"),
            ("news", "news", "protected"),
            ("mice", "mouse", "dictionary"),
            ("class", "class", "none"),
            ("is", "is", "none"),
            ("kindern", "kind", "ending"),
            ("cats", "cats", "none"),
        ],
    )


def test_each_inflection_group_maps_to_one_unique_stem(frame, lines_of):
    texts = [
        (group, lang, group)
        for lang, groups in INFLECTION_GROUPS.items()
        for group in groups
    ]
    stems_by_group = defaultdict(set)
    for row in stem_words(frame(texts, TEXT_SCHEMA), lines_of({})).collect():
        stems_by_group[row.id].add((row.lang, row.stem))
    assert not {
        group: stems for group, stems in stems_by_group.items() if len(stems) > 1
    }
    assert len(set.union(*stems_by_group.values())) == len(texts)


def test_every_token_is_stemmed_and_overrides_take_precedence(spark, data_dir):
    rows = text.morphological_analysis(spark, data_dir).collect()
    overrides = {
        (row.id, row.pos): row for row in text.stem_overrides(spark, data_dir).collect()
    }
    assert len(rows) == len(overrides)
    for row in rows:
        override = overrides[row.id, row.pos]
        if row.rule == "ending":
            assert (
                override.rule == "none"
                and row.stem != row.token
                and row.token.startswith(row.stem[:-1])
            )
        else:
            assert (row.stem, row.rule) == (override.stem, override.rule)


def test_stem_rules_are_applied_in_step_order(spark, data_dir):
    rules = pq.read_table(f"{data_dir}/stem_rules.parquet").to_pylist()
    rules.sort(key=lambda rule: (rule["step_no"], -len(rule["ending"])))
    words = text.stemmed_vocabulary(spark, data_dir).collect()
    for word in (word for word in words if word.rule in ("none", "ending")):
        stem, last_step = word.token, None
        for rule in (rule for rule in rules if rule["lang_s"] == word.lang):
            base = stem.removesuffix(rule["ending"])
            if (
                rule["step_no"] != last_step
                and base != stem
                and len(base) >= rule["min_stem"]
            ):
                stem = base + rule["replacement"]
                last_step = rule["step_no"]
        assert word.stem == stem
    assert {"ending", "none"} <= {word.rule for word in words} and "ja" in {
        word.lang for word in words
    }
