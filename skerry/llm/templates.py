"""Normalise texts to templates: lowercase words with placeholders for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    replace,
    upper,
    when,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and temperature whose plural ends in "s".
_COUNTED_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram tonne ton ounce pound lb
    milliliter liter millilitre litre gallon quart pint cup
    second minute hour day week month year
    dollar cent euro degree
""".split()

# All other units: irregular forms, abbreviations and symbols.
_OTHER_UNITS = """
    inch inches foot feet mm cm km ft mi mph kph mg kg oz ml sec min hr hrs
    yen usd eur percent celsius fahrenheit kelvin $ € £ ¥ % °
""".split()

# Words that are capitalised because they start a sentence, not because they are names.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some he she it they we you his her their there
    how what which who when where why if then so and but or after before in on at for from of to
    with by is are was were do does did can given find suppose let
""".split()

_UNITS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TOKEN = "|".join(
    [
        r"\p{Ll}[\p{L}\p{M}]*+",
        rf"(?={_CAPITALISED} \p{{Lu}})(?!(?i:{'|'.join(_SENTENCE_STARTERS)}) )"
        rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}(?![\p{{L}}\p{{M}}])",
        r"\p{Lo}(?<=\p{IsHan})",
        r"\p{L}[\p{L}\p{M}]*+",
        r"[0-9]++(?:[.,/][0-9]++){0,8}",
        r"[$€£¥%°]",
    ]
)


def extract_tokens(text: Column) -> Column:
    """Extract words, numbers and unit symbols. Up to three capitalised words form one token."""
    # Replace sharp s with "ss" to match its two-letter uppercase form.
    normalised = replace(text, lit("ß"), lit("ss"))
    return regexp_extract_all(normalised, lit(rf"(?! )(?:{_TOKEN})"), 0)


def build_template(tokens: Column | str, lowercase_tokens: Column | str) -> Column:
    """Map each token to its placeholder, or to its lowercase form if no placeholder applies."""

    def normalise_token(token: Column, word: Column) -> Column:
        placeholder = when(word.isin(_NUMBER_WORDS), NUMBER).when(
            word.isin(_UNITS), UNIT
        )
        return (
            when(
                word.isin(*_NUMBER_WORDS, *_UNITS, *_SENTENCE_STARTERS),
                placeholder.otherwise(word),
            )
            .when((word >= "0") & (word < ":"), NUMBER)
            .when((token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    return zip_with(tokens, lowercase_tokens, normalise_token)
