"""Synthetic labelled examples for bootstrapping a PII detector without real personal data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.columns import let
from spendtrail.llm.pii_candidates import extract_digits, luhn_remainder


class ExampleTemplate(NamedTuple):
    """Pipe-delimited prefixes (``leads``) and value formats. Negative examples have an empty kind.

    In a format, ``#`` is a digit, ``N`` a digit from 2 to 9, ``B`` a number up to 255, ``H`` a hex
    digit, ``W`` a word, ``L`` the Luhn check digit and ``X`` an invalid check digit.
    """

    kind: str
    leads: str
    formats: str


_NEUTRAL_PREFIXES = "|see |and |und |de |* |(|: |\n|2024 "
_NON_PII_PREFIXES = "order |invoice no. |ISBN |SKU: |serial |ref #|tracking |id=|Rechnung |pedido |part "
_PHONE_PREFIXES = (
    "tel: |call me on |Phone |mobile: |fax |Telefon |téléphone : |teléfono "
)
_CARD_PREFIXES = "card |credit card number: |Visa |Kreditkarte |carte |tarjeta "

_EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        f"{_NEUTRAL_PREFIXES}|email: |contact |write to ",
        "W [at] W [dot] com|W.W(at)W.org|W## {at} W.net|W at W dot com|W.W @ W.de|W[at]W[dot]W"
        "|W_W AT W DOT edu|W.##@W#.W.com|W@W.W|W <at> W.W.fr",
    ),
    ExampleTemplate(
        "",
        _NEUTRAL_PREFIXES,
        "available at W.com|W at www.W.org|W at W.W|look at the dot product|W at W dot W|W at #.##",
    ),
    ExampleTemplate(
        "ip",
        f"{_NEUTRAL_PREFIXES}|IP |host |client address ",
        "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|B dot B dot B dot B|B(.)B(.)B(.)B|fe80::HHHH:HHH:HHHH"
        "|2001:HHH:HHHH:HH:HHHH:HHHH:H:HHHH|2HHH:HHHH::HH|2001:HHHH:HHH::HHHH:H",
    ),
    ExampleTemplate(
        "", "version |build |section |ref ", "#.#.#.#|##.#.###.##|#.##.#.N##"
    ),
    ExampleTemplate(
        "",
        _NEUTRAL_PREFIXES,
        "B.9##.B.B|7##.B.B.B|B.B.B.4##|#.#.#.#.#.#|20##:##:##|20##:##:##:##",
    ),
    ExampleTemplate(
        "card",
        f"{_NEUTRAL_PREFIXES}|{_CARD_PREFIXES}",
        "4##############L|5##############L|N##############L|4### #### #### ###L|37############L"
        "|5###-####-####-###L|4###.####.####.###L|37## ###### ####L|4### - #### - #### - ###L"
        "|5###/####/####/###L|4###_####_####_###L",
    ),
    ExampleTemplate(
        "card", _CARD_PREFIXES, "4##############X|5### #### #### ###X|4###########L"
    ),
    ExampleTemplate(
        "",
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "###############X|4##############X|N### #### #### ###X|978#########X|1###########L"
        "|####-####-####-###X|0##############X|##################X|####-####-####",
    ),
    ExampleTemplate(
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (N##) N##-####|+## ## #### ####"
        "|0N ## ## ## ##|0N# #### ####|0N##/#######|(0N#) ########|+1-N##-N##-####"
        "|00## N## #######|1-8##-N##-####|0N.##.##.##.##",
    ),
    ExampleTemplate(
        "phone",
        _PHONE_PREFIXES,
        "N#########|N##-####|0N#########|6## ### ###|N## N## ####",
    ),
    ExampleTemplate(
        "",
        _NON_PII_PREFIXES,
        "N#########|N##-N##-####|###-#-##-######-#|0N#########|##-#######",
    ),
    ExampleTemplate(
        "",
        f"{_NEUTRAL_PREFIXES}|total |on ",
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|N ### ###|N##.###.###|19##-20##|N#########|N######"
        "|#.######|N###.###|20##-0#-1# 1#:##|# ## ## # ## ##|N##-N##|(20##) ###-###|0.########",
    ),
    ExampleTemplate(
        "",
        '|token = "|sha |commit |key: ',
        "HHHHa#######bHHHHHHHHHHH|HHc##############LdHH|##########eHHHHHH|HHHHf0#########"
        "|HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|4##############LaHHH|HHHb4##############L",
    ),
)
_SUFFIXES = "|.|, W| W W|\nW|) W|! W|. W|*** W| 2024 W| 192.0.2.14 W"
_WORDS = (
    "anna|miller|office|river|marta|sales|garcia|blue|jean|weber|garden|team|north|lee"
)


def _seeded_randint(upper_bound: Column | int, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("id", *salt), F.lit(upper_bound)).cast("int")


def _seeded_choice(options: Column | str, *salt: Column) -> Column:
    choices = F.split(F.lit(options), r"\|")
    return choices[_seeded_randint(F.size(choices), *salt)]


def _fill_template(template: Column) -> Column:
    def expand_symbol(symbol: Column, position: Column) -> Column:
        return (
            F.when(symbol == "#", _seeded_randint(10, position).cast("string"))
            .when(symbol == "N", (2 + _seeded_randint(8, position)).cast("string"))
            .when(symbol == "B", _seeded_randint(256, position).cast("string"))
            .when(symbol == "H", F.lower(F.hex(_seeded_randint(16, position))))
            .when(symbol == "W", _seeded_choice(_WORDS, position, template))
            .otherwise(symbol)
        )

    def fill_check_digit(value: Column) -> Column:
        digits = extract_digits(F.regexp_replace(value, "[LX].*", "0"))
        check_digit = F.coalesce((10 - luhn_remainder(digits)) % 10, F.lit(0))
        invalid_digit = (check_digit + 1 + _seeded_randint(9, value)) % 10
        with_check_digit = F.replace(value, F.lit("L"), check_digit.cast("string"))
        return F.replace(with_check_digit, F.lit("X"), invalid_digit.cast("string"))

    return let(
        F.array_join(F.transform(F.split(template, ""), expand_symbol), ""),
        fill_check_digit,
    )


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000, first: int = 0
) -> DataFrame:
    """Generate short ``(text, spans)`` rows around one value each, seeded only by row ID."""
    templates = F.lit([list(template) for template in _EXAMPLE_TEMPLATES])
    template = templates[_seeded_randint(len(_EXAMPLE_TEMPLATES), F.lit("recipe"))]
    samples_df = spark.range(first, first + n_examples).select(
        template[0].alias("kind"),
        F.concat(
            _fill_template(F.lit("W W ")), _seeded_choice(template[1], F.lit("lead"))
        ).alias("lead"),
        _fill_template(_seeded_choice(template[2], F.lit("format"))).alias("value"),
        _fill_template(_seeded_choice(_SUFFIXES, F.lit("tail"))).alias("tail"),
    )

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))

    end = F.length("lead") + F.length("value")
    value_span = build_span(F.col("kind"), F.length("lead"), end)
    suffix_ip_length = F.length(F.regexp_extract("tail", r"^ \d+\.[\d.]+", 0))
    suffix_ip_span = build_span(F.lit("ip"), end + 1, end + suffix_ip_length)
    spans = F.array(
        F.when(F.col("kind") != "", value_span),
        F.when(suffix_ip_length > 0, suffix_ip_span),
    )
    return samples_df.select(
        F.concat("lead", "value", "tail").alias("text"),
        F.array_compact(spans).alias("spans"),
    )
