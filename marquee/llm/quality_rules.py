"""Rule-based quality filter: a table of thresholds compiled into one projection.

``THRESHOLDS`` names ratios and their allowed ranges. ``judge`` turns counts of a
text (words, symbols, stop words, lines) into one Spark projection that yields
the counts and the verdict in the same pass over the table, with built-in
functions only.

Stop words are counted in the languages of ``STOP_WORDS``; their share is not asked of
texts in other scripts. Words are what white space parts, so a text in a script that
writes without spaces has few. A null or empty text has no words and fails. Each row is judged on its own, so
repeated rows get equal verdicts and no text length is special. Repeated word
windows are found by 64-bit hashes inside one text. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Common function words by language, in the Latin, Cyrillic and Greek scripts.
STOP_WORDS = {
    "en": "the of and to in is that with for be this are it was on by from at an as",
    "de": "der die das und den zu in ist ein eine von mit auf für des dem nicht sich auch",
    "fr": "le la les de des et un une du en est que qui dans pour par sur au avec pas",
    "es": "el los las del y un una que en por con para se su es al lo como no",
    "af": "die en van het is in wat nie dat vir met om te op was",
    "az": "və bu bir ilə üçün də da ki olan daha sonra",
    "ca": "el la els les de i que en per amb un una del és no al",
    "cs": "a v na je se že s z do to o jako pro ale by jsou byl",
    "cy": "y yr yn a i o ar ac am ei mae oedd wedi gan",
    "da": "og i at det en den til er som på de med for af ikke var et",
    "et": "ja on ei see et ta oli ka kui oma mis aga ning",
    "eu": "eta da bat ez du zen dira ere izan baina dute",
    "fi": "ja on ei se että hän oli joka mutta ovat myös kun niin ole",
    "ga": "an na agus ar is a i go le do ag bhí sé tá",
    "gl": "o a os as de e que en un unha do da para con non por",
    "hr": "i u je na se da su za od s a kao koji što iz nije",
    "hu": "a az és hogy nem is egy volt ez meg de csak már ha",
    "id": "yang dan di dari ini itu untuk dengan pada adalah tidak ke dalam oleh akan",
    "is": "og að í á er sem var það til um við ekki með en",
    "it": "il di e la che un una per è in del della con non le si da sono al",
    "lt": "ir kad yra į iš su buvo ne tai kaip jis bet o",
    "lv": "un ir ka ar no uz bija tas par kas arī bet nav",
    "nl": "de het een van en in is dat op te met voor zijn niet aan er",
    "no": "og i det er som på en til av for at med de ikke har var et",
    "pl": "i w na z się nie do to że jest o jak za od po dla ale",
    "pt": "o a os as de e que do da em um uma para com não no na por se",
    "ro": "și şi de la în a cu pe nu un o este din care să că pentru",
    "sk": "a v na je sa že s z do to o ako pre ale by sú bol",
    "sl": "in je v na se da so za z ki pa ne tudi kot bi",
    "sq": "të e në dhe i një për me që nga është më si u",
    "sv": "och i att det en som är på av för med den till inte de ett var",
    "sw": "ya na wa kwa ni katika za la cha kuwa hii huo kama yake",
    "tl": "ang ng sa na mga ay at si ni hindi ito para",
    "tr": "ve bir bu da de için ile çok olarak ne gibi daha olan ama sonra",
    "vi": "và của là có được cho không một trong các những với người này đã",
    "be": "і ў не на што з да як у а гэта за яго ён",
    "bg": "и на да се не за от е в с че са като по но",
    "kk": "және бұл бір мен үшін де да деп осы болды еді",
    "mk": "и на да се во од за не е со што ќе како по",
    "ru": "и в не на я что он с это как по но из у к за а от его она было",
    "sr": "и у је на се да су за од с а као који што из није",
    "uk": "і в не на що з та до як у за це він є але його й",
    "el": "και το να η ο του της την με για που τα στο είναι από δεν τον των θα στην",
}
#: A letter of the scripts of ``STOP_WORDS``.
COVERED_LETTER = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]"

#: Ratio, smallest and largest allowed value (None: no limit).
THRESHOLDS = (
    ("chars_per_word", 2.0, 20.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("exclamations_per_word", None, 0.5),
    ("duplicate_line_share", None, 0.5),
    ("repeated_word_share", None, 0.3),
)

RATIOS = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / n_words",
}


#: Texts that a ratio does not judge. Stop words are none where most letters are of other scripts.
EXEMPT = {
    "stop_word_share": (
        f"2 * regexp_count(text, r'{COVERED_LETTER}') < regexp_count(text, r'\\p{{L}}')"
    ),
}


def compile_rules(thresholds=THRESHOLDS) -> Column:
    """One boolean expression over counts and ``text``: every ratio that applies lies in its range."""
    tests = []
    for ratio, low, high in thresholds:
        value = f"({RATIOS[ratio]})"
        own = [f"{value} >= {low}"] if low is not None else []
        own += [f"{value} <= {high}"] if high is not None else []
        if own and ratio in EXEMPT:
            own = [f"({' AND '.join(own)} OR {EXEMPT[ratio]})"]
        tests += own
    return F.expr(" AND ".join(tests) or "true")


def window_hashes(words: str) -> str:
    """SQL for one 64-bit hash per window of ``WINDOW`` words, in text order.

    Word hashes are joined with those 1, 2 and 4 places on, which doubles the
    span each time and costs three short passes instead of one slice per word.
    """
    hashes = f"transform({words}, w -> xxhash64(w))"
    span = 1
    while span < WINDOW:
        joined = f"transform(a, (h, i) -> xxhash64(h, get(a, i + {span})))"
        hashes = f"element_at(transform(array({hashes}), a -> {joined}), 1)"
        span *= 2
    return f"slice({hashes}, 1, size({words}) - {WINDOW - 1})"


def repeated_words(words: str) -> Column:
    """Words inside windows that occur more than once in the array ``words``.

    Most texts repeat no window: counting distinct hashes settles them. Otherwise
    the windows are sorted by hash, equal neighbours give the repeated positions,
    and each position adds the words that the one before it did not cover.
    """
    by_hash = "array_sort(transform(hashes, (h, i) -> struct(h, i)))"
    twice = "(k > 0 AND get(s, k - 1).h = x.h) OR (get(s, k + 1).h <=> x.h)"
    places = (
        f"flatten(transform(array({by_hash}), s -> transform(filter(transform(s, (x, k) -> "
        f"struct(x.i AS i, {twice} AS twice)), x -> x.twice), x -> x.i)))"
    )
    covered = (
        f"aggregate(array_sort({places}), struct({-WINDOW} AS last, 0L AS n), "
        f"(a, p) -> struct(p AS last, a.n + least({WINDOW}, p - a.last) AS n), a -> a.n)"
    )
    counted = (
        f"element_at(transform(array({window_hashes(words)}), hashes -> CASE WHEN "
        f"size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE {covered} END), 1)"
    )
    return F.expr(f"CASE WHEN size({words}) <= {WINDOW} THEN 0L ELSE {counted} END")


def judge(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Counts and verdict per document.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated words;
    ``kept`` is true where the text passes that and every threshold.
    """
    stop_words = ", ".join(f"'{w}'" for w in sorted(set(" ".join(STOP_WORDS.values()).split())))
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    counts = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        F.expr(f"size(filter(words, w -> lower(w) IN ({stop_words})))")
        .cast("long")
        .alias("n_stop_words"),
        "text",
    )
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = counts.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(compile_rules(thresholds))
    )
    return judged.drop("text")
