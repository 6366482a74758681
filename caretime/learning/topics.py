"""Classify free-text reasons into themes, across spellings and languages.

Reasons are only a few words long, too short for a topic model to align topics across languages.
Instead, a small list of word stems seeds each theme, and the lexicon is expanded from the data:
first with words that co-occur with a single theme, then with misspellings of all lexicon words.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    sha2,
    size,
    unhex,
    when,
)

from caretime.functions.text import words
from caretime.operators.joins import null_safe_join, union_all, with_group_aggregates
from caretime.session import materialize

UNSPECIFIED = "unspecified"
OTHER = "other"

# Seed words are lowercase and unaccented. "*" is a wildcard, so stems also match inside compounds.
# Earlier themes win ties: a work trip is classified as work, and a dentist's visit as illness.
THEMES = {
    "illness": """*sick* ill illness unwell fever* flu cough* *ache *aches infect* *virus* injur*
        doctor* dentist* clinic* hospital* medic* surgery operation *therap* vaccin*
        *krank* *arzt* *schmerz* erkalt* klinik* *sjuk* *lakar* feber forkyl* malad* medecin*
        hopital fievre enferm* fiebre chory chora chorob* lekarz* szpital* *болез* *болел*
        больниц* врач* 病気 病院 風邪 入院""",
    "work": """work working job* *shift* overtime office business interview conference deadline*
        client* customer* boss colleague* duty *arbeit* uberstund* buro *schicht* tagung
        *jobb* arbet* overtid* konferens* travail* boulot bureau trabaj* oficina turno* praca
        pracy sluzbow* *работ* командир* 出張 仕事 残業 夜勤""",
    "care_services": "placement* respite supervis* foster* casework* mediat* custody jugendamt",
    "school": """*school* teacher* class exam exams homework kindergarten nursery *schul* lehrer*
        eltern* *skol* foraldramot* larar* ecole scolaire escuela escolar colegio *szkol* школ*
        学校""",
    "family": """birthday* wedding* funeral* grand* granny cousin* sibling* aunt* uncle* family
        christening anniversar* *geburtstag* *hochzeit* beerdigung familie* oma opa tante onkel
        *kalas brollop* begravning mormor farmor morfar farfar fete mamie mariage anniversaire
        famille cumplean* boda abuel* familia* urodzin* babci* wesele бабуш* свадьб* 家族""",
    "activities": """*ball *boll* soccer hockey tennis swim* *match tournament* lesson* practice
        rehearsal* choir concert* ballet dance* piano scout* *sport* fußball* schwimm* *turnier*
        konzert* futbol partido natacion piscine mecz спорт* трениров* 試合""",
    "travel": """trip trips travel* holiday* vacation* camping cabin ferry abroad cruise beach ski
        skiing *urlaub* *reise* *ferien* *resa semester* vacance* voyage* viaje* vacacion* wyjazd*
        wakacj* поездк* отпуск* 旅行""",
    "logistics": """car bus train trains flight* traffic delay* snow* storm* moving strike repair*
        renovat* umzug *panne *streik* stau verspat* flytt* forsen* demenag* greve mudanza huelga
        переезд*""",
    "exchange": """swap* switch* exchang* trading trade favour favor owe owed return *tausch* byte
        byter echange cambio обмен*""",
}
_PLACEHOLDERS = ("null", "none", "na", "tbd")
_WEIGHTS = {"seed": 4, "misspelling": 3, "company": 1}
_MIN_COOCCURRENCES = 5
_MIN_PURITY = 0.9
# Short words are one edit away from many others, so the frequency ratio required for a spelling
# correction is multiplied by this factor for each letter below four.
_EVIDENCE_PER_LETTER = 26


def reason_topics(details: DataFrame, themes: Mapping[str, str] = THEMES) -> DataFrame:
    """Return one row per distinct reason, with its ``topic``, deciding ``keyword`` and ``n_rows``.

    A reason with no words is ``unspecified``; one with no word in the lexicon is ``other``.
    """
    reasons = (
        details.filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(count("*").alias("n_rows"))
        .withColumn("wording", unhex(sha2("reason", 256)))
        .withColumn("words", array_except(words("reason"), lit(list(_PLACEHOLDERS))))
    )
    reasons = materialize(reasons)
    tokens = reasons.select("wording", posexplode("words").alias("place", "word"))
    vocabulary = tokens.groupBy("word").agg(count("*").alias("n_uses"))

    lexicon = materialize(_match_seed_words(vocabulary, themes))
    lexicon = materialize(lexicon.unionByName(_expand_by_cooccurrence(tokens, lexicon)))
    lexicon = union_all([lexicon, _find_misspellings(vocabulary, lexicon)])

    topic = get(lit(list(themes)), col("theme"))
    fallback = when(size("words") == 0, UNSPECIFIED).otherwise(OTHER)
    return reasons.join(_vote_on_themes(tokens, lexicon), "wording", "left").select(
        "reason", coalesce(topic, fallback).alias("topic"), "keyword", "n_rows"
    )


def _match_seed_words(vocabulary: DataFrame, themes: Mapping[str, str]) -> DataFrame:
    patterns = ("|".join(stems.replace("*", ".*").split()) for stems in themes.values())
    theme = coalesce(
        *(
            when(col("word").rlike(f"^(?:{pattern})$"), theme_index)
            for theme_index, pattern in enumerate(patterns)
        )
    )
    weight = lit(_WEIGHTS["seed"])
    return vocabulary.select(
        "word", theme.alias("theme"), weight.alias("weight")
    ).dropna()


def _vote_on_themes(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Choose each reason's theme by a weighted vote of its lexicon words.

    Earlier words get more weight, because people state the main reason first.
    """
    vote_weight = "weight / pow(4, place DIV 3)"
    votes = (
        null_safe_join(tokens, lexicon, ["word"])
        .groupBy("wording", "theme")
        .agg(
            expr(f"sum({vote_weight}) AS votes"),
            expr(f"max_by(word, struct({vote_weight}, -place)) AS keyword"),
        )
    )
    best = expr("max(struct(votes, -theme AS precedence, theme, keyword)) AS best")
    return (
        votes.groupBy("wording")
        .agg(best)
        .select("wording", "best.theme", "best.keyword")
    )


def _expand_by_cooccurrence(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find new words that nearly always co-occur with the same theme in labelled reasons."""
    cooccurrences = (
        tokens.join(_vote_on_themes(tokens, lexicon), "wording")
        .groupBy("word", "theme")
        .count()
    )
    return (
        with_group_aggregates(cooccurrences, ["word"], n_labelled=F.sum("count"))
        .filter(
            f"count >= {_MIN_COOCCURRENCES} AND count >= {_MIN_PURITY} * n_labelled"
        )
        .join(lexicon, "word", "left_anti")
        .select("word", "theme", lit(_WEIGHTS["company"]).alias("weight"))
    )


def _find_misspellings(vocabulary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find rare words that are one edit away from a more frequent lexicon word.

    Uses symmetric delete matching: both sides are joined on their single-deletion variants.
    """
    variants_sql = """array_distinct(transform(sequence(1, length(word) + 1),
                      place -> xxhash64(overlay(word PLACING '' FROM place FOR 1))))"""
    # One edit changes the length by at most one, so words of other lengths need no variants.
    lengths = lexicon.selectExpr(
        "explode(sequence(length(word) - 1, length(word) + 1)) AS n_letters"
    )
    variants = (
        vocabulary.withColumn("n_letters", length("word"))
        .join(lengths.distinct(), "n_letters", "left_semi")
        .withColumn("variant", explode(expr(variants_sql)))
    )
    weight = lit(_WEIGHTS["misspelling"])
    corrections = (
        variants.join(lexicon, "word")
        .groupBy("variant")
        .agg(expr("max(struct(n_uses, theme, weight)) AS meant"))
    )
    return (
        variants.join(lexicon, "word", "left_anti")
        .join(corrections, "variant")
        .filter(
            f"meant.n_uses > n_uses * pow({_EVIDENCE_PER_LETTER}, greatest(4 - n_letters, 0))"
        )
        .groupBy("word")
        .agg(F.max("meant").alias("meant"))
        .select("word", "meant.theme", least("meant.weight", weight).alias("weight"))
    )
