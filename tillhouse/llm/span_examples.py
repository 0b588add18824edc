"""Synthetic labeled sentences with fake PII and hard negatives, for training when no annotated text is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.span_candidates import luhn_remainder_sql

_NEUTRAL_PREFIXES = ("", "and ", "see ", "it is ", "(", "\n")
_EMAIL_PREFIXES = (*_NEUTRAL_PREFIXES, "write to ", "e-mail: ", "contact ")
_IP_PREFIXES = (*_NEUTRAL_PREFIXES, "IP ", "login from ", "client address ")
_CARD_PREFIXES = ("card ", "Visa: ", "paid by card no. ", "Kreditkarte ", "tarjeta ")
_PHONE_PREFIXES = ("call ", "phone: ", "Tel. ", "mobile ", "fax ", "appelez le ")
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ref ",
    "tracking: ",
    "serial ",
    "id ",
    "#",
    "item_",
)

# Each entry is (kind, templates, prefixes); kind is None for hard negatives.
# In a template, # is a digit, ~ a letter, ^ a hexadecimal digit and ! the Luhn check digit; > ends the span early.
_FORMATS = (
    (
        "email",
        (
            "~~~~.~~~@~~~~~.com",
            "~~é~~@~~~~.fr",
            "~~ü~.##@~~ö~~.~~~~~~.de",
            "ñ~~~~~~~~~ó.~~~@~~~.es",
        ),
        _EMAIL_PREFIXES,
    ),
    (
        "email",
        (
            "~~~~ [at] ~~~~~ [dot] org",
            "~~~.~~~(at)~~~~.net",
            "~~~~~[AT]~~~[DOT]co[DOT]uk",
        ),
        _EMAIL_PREFIXES,
    ),
    (
        "ip",
        (
            "1##.##.1##.#",
            "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
            "fe80::^^^^:^^^^:^^^:^^^^",
            "2001:db8::^^",
        ),
        _IP_PREFIXES,
    ),
    (
        "card",
        (
            "4### #### #### ###!",
            "5##############!",
            "37## ###### ####!",
            "34############!",
        ),
        (*_NEUTRAL_PREFIXES, *_CARD_PREFIXES),
    ),
    (
        "card",
        ("4###.####.####.###!", "4###-####-####-####", "5### #### #### ####"),
        (*_NEUTRAL_PREFIXES, *_CARD_PREFIXES),
    ),
    (
        "card",
        (
            "4###############",
            "4###########!",
            "4### #### #### ###!> ## ##",
            "5##############!> ###",
        ),
        _CARD_PREFIXES,
    ),
    (
        "phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ),
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
    ),
    (
        "phone",
        ("+1 (###) ###-####", "+44 ## #### ####", "+49 ### #######", "0###/#######"),
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
    ),
    ("phone", ("##########", "###-####", "### ### ###", "#### ####"), _PHONE_PREFIXES),
    (
        None,
        (
            "##########",
            "###-####",
            "### ### ###",
            "#### ####",
            "################",
            "#####",
            "########",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        (
            "##########",
            "###-####",
            "###-###-####",
            "################",
            "##############!",
            "#############",
        ),
        _NON_PII_PREFIXES,
    ),
    (
        None,
        ("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "20##-1#-0# 1#:##:##"),
        (*_NEUTRAL_PREFIXES, "date "),
    ),
    (None, ("1#:3#:0#", "0#:1#:4#"), _NEUTRAL_PREFIXES),
    (
        None,
        (
            "978-#-###-#####-#",
            "978##########",
            "#####-####",
            "###-###",
            "## ## ## ## ## ##",
        ),
        (*_NEUTRAL_PREFIXES, "ISBN "),
    ),
    (
        None,
        (
            "####.##",
            "##.######",
            "1#.###.###",
            "+#.###",
            "#.#.3###.###",
            "9##.###.##.#",
        ),
        (*_NEUTRAL_PREFIXES, "version "),
    ),
    (
        None,
        (
            "^^:^^:^^:^^:^^:^^",
            "cafe::add",
            "~~~~ (at) ~~~~",
            "#~##~######~#~###~#####~",
            "~~#########~",
        ),
        _NEUTRAL_PREFIXES,
    ),
)
_SUFFIXES = ("", ".", ", thanks", " today", ")", "!!", "\nand so on", " or later.")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` with ground-truth `spans` (`kind`, `start`, `end`). Deterministic per seed."""

    def random_index_sql(salt: str, num_choices: int) -> str:
        return f"int(pmod(xxhash64(id, {seed}, {salt}), {num_choices}))"

    def random_choice(
        name: str, values: list[str] | tuple[str, ...], salt: str
    ) -> Column:
        return F.split(F.lit("|".join(values)), "[|]")[
            F.expr(random_index_sql(f"'{salt}'", len(values)))
        ].alias(name)

    cases = [
        (kind or "", template, prefix)
        for kind, templates, prefixes in _FORMATS
        for template in templates
        for prefix in prefixes
    ]
    sampled = spark.range(count).select(
        "id",
        *(
            random_choice(name, values, "case")
            for name, values in zip(("kind", "form", "lead"), zip(*cases))
        ),
        random_choice("ending", _SUFFIXES, "ending"),
    )
    char_sql = f"""CASE mark WHEN '#' THEN string({random_index_sql("i", 10)}) WHEN '~' THEN chr(97 + {random_index_sql("i", 26)})
        WHEN '^' THEN lower(hex({random_index_sql("i", 16)})) WHEN '>' THEN '' ELSE mark END"""
    check_digit = (
        f"""string((10 - {luhn_remainder_sql("replace(drawn, '!', '0')")}) % 10)"""
    )
    span = "struct(kind, length(lead) AS start, length(lead) + length(substring_index(form, '>', 1)) AS end)"
    rendered = sampled.withColumn(
        "drawn",
        F.expr(f"concat_ws('', transform(split(form, ''), (mark, i) -> {char_sql}))"),
    )
    return rendered.selectExpr(
        f"concat(lead, replace(drawn, '!', {check_digit}), ending) AS text",
        f"IF(kind = '', array(), array({span})) AS spans",
    )
