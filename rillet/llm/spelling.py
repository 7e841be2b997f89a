"""Spelling variants: words one letter apart, found through permuterm rotations.

A word with an end mark, ``word$``, is written in all its rotations.  Those
of two words that differ in one letter agree in all but their last one: of
``A x B`` and ``A y B``, ``B$Ax`` and ``B$Ay``; and where a letter is left
out, ``B$A`` is itself a rotation.  So the rotations that share a beginning
are variants of each other.  As they differ in one letter alone, such a group
has at most one member more than the alphabet has letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Latin letters, with those of Latin-1; the pattern takes runs of them after A-Z became small.
RUN = r"([a-zÀ-ÿ]{%d,})"


def latin_runs(text: str, least: int) -> Column:
    """Whole runs of at least ``least`` Latin letters, with A-Z in small letters; none in a null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(RUN % least), F.lit(1))


def with_slips(run: Column, place: Column, one_in: int) -> Column:
    """``run`` with one letter lost in about one of ``one_in`` occurrences, always the same ones.

    ``place`` names where the run stands; it and the run decide.  Such slips
    give texts without typing errors variants of known origin.
    """
    draw = F.crc32(F.concat_ws(":", place.cast("string"), run).cast("binary"))
    lost = F.pmod(draw, F.length(run)).cast("int")
    return F.when(draw % one_in == 0, F.concat(run.substr(F.lit(1), lost), run.substr(lost + 2, F.length(run)))).otherwise(run)


def rotations(word: Column) -> Column:
    """All rotations of ``word$``: ``start``, what stands before the last letter (all, where the mark comes last
    or no letter is skipped), ``letter``, the last letter or none, and ``first``, whether it is not a repeat of the letter before it."""

    def turned(skipped: int):
        def turn(place: Column) -> Column:
            before, after = word.substr(F.lit(1), place), word.substr(place + skipped + 1, F.length(word))
            letter = word.substr(place + 1, F.lit(skipped))
            return F.struct(
                F.concat(after, F.lit("$"), before).alias("start"), letter.alias("letter"),
                (letter != before.substr(F.greatest(place, F.lit(1)), F.lit(1))).alias("first"),
            )
        return turn

    places = F.sequence(F.lit(0), F.length(word))
    return F.concat(F.transform(places, turned(0)), F.transform(F.slice(places, 1, F.length(word)), turned(1)))


def neighbours(words: DataFrame) -> DataFrame:
    """For each ``word`` with another one letter apart: ``word``, ``n_near``, how many there are, and the most
    frequent one as ``near_n`` and ``near`` (of equally frequent ones the first in code-point order).

    ``words`` has distinct words and their counts ``n``.
    """
    turned = words.select("n", F.explode(rotations(F.col("word"))).alias("turn")).select("n", "turn.*")
    shared = turned.withColumn("members", F.count("*").over(Window.partitionBy("start"))).where("members > 1")
    groups = shared.groupBy("start").agg(F.collect_list(F.struct("letter", "first", "n")).alias("group"))
    after, before = F.substring_index("start", "$", 1), F.substring_index("start", "$", -1)

    def whole(member: Column) -> Column:
        return F.concat(before, member["letter"], after)

    def near(member: Column):
        def test(other: Column) -> Column:
            # A letter that repeats could be left out at any of its places: only the first counts.
            replaced = (member["letter"] != "") & (other["letter"] != "")
            left_out = ((member["letter"] == "") & other["first"]) | ((other["letter"] == "") & member["first"])
            return (member["letter"] != other["letter"]) & (replaced | left_out)
        return test

    def summary(member: Column) -> Column:
        others = F.filter("group", near(member))
        ranked = F.transform(others, lambda o: F.struct((-o["n"]).alias("less"), whole(o).alias("near")))
        return F.struct(whole(member).alias("word"), F.size(others).alias("n_near"), F.array_min(ranked).alias("best"))

    found = groups.select(F.explode(F.transform("group", summary)).alias("one")).select("one.*").where("n_near > 0")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def follow(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``: the last word that forms lead to, ``root``.

    Every round doubles the steps taken.  A form is several times as
    frequent as its word, so there are no circles and few rounds.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to each ``word`` with its count ``n``.

    Words are near if one letter is replaced, left out or put in.  The
    ``form`` of a word is its most frequent near word, where that is at
    least ``times`` as frequent; ``root`` follows forms to the end.  A word
    without a form is its own root.  Rows of a repeated word are added up;
    null and empty words are left out.  No word may hold a ``$``.
    """
    words = written(words.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    close = written(neighbours(words), "near_words")
    forms = words.join(close, "word").where(F.col("near_n") >= times * F.col("n"))
    forms = written(forms.select("word", F.col("near").alias("form"), F.col("near_n").alias("form_n")), "forms")
    return (
        words.join(close.select("word", "n_near"), "word", "left")
        .join(forms, "word", "left")
        .join(follow(forms), "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
        )
    )


def count_latin_words(
    docs: DataFrame, letters: int = 6, least: int = 5, one_in: int | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Words of at least ``letters`` Latin letters that stand at least ``least`` times in the texts: ``word``, ``n``.

    A-Z count as small letters; a null text has no words.  With ``one_in``,
    one of so many occurrences loses a letter (see ``with_slips``); a null
    key then counts as an empty one.
    """
    runs = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.explode(latin_runs(text, letters)).alias("run"))
    word = with_slips(F.col("run"), F.col("key"), one_in) if one_in else F.col("run")
    counted = runs.select(word.alias("word")).where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least)
