"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from patronlens.llm.expressions import let

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# Matches a word, a number with its separators, or a unit symbol. Anything else is a delimiter.
_TOKEN_PATTERN = r"[A-Za-z\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,4}|[%°\p{Sc}]"

# English number words, units of measure, and words that are capitalized without being names.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
_UNIT_NAMES = """
    millimeter centimeter meter metre kilometer kilometre yard mile milligram gram kilogram ounce
    pound ton milliliter liter litre cup pint gallon second minute hour day week month year cent
    dollar euro degree
""".split()
_OTHER_UNITS = """
    inch inches foot feet percent yen mm cm m km ft mg g kg oz lb lbs ml mph % ° $ € £ ¥
""".split()
_SENTENCE_OPENERS = """
    a after all an and are as at before but calculate can compute did do does each every find for
    from given he her his how i if in is it its let on she so suppose that the their then there
    these they this to we what when where which while who why with you
""".split()

_UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_OTHER_UNITS]


def extract_template(text: Column) -> Column:
    """Return a struct of the text's lowercased `words` and a `template` of the same length.

    A word with an uppercase letter is treated as a name unless it is a common sentence opener. This
    rule ignores context, so a passage has the same template wherever it appears.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(_UNITS), UNIT)
            .when((token != word) & ~word.isin(_SENTENCE_OPENERS), NAME)
            .otherwise(word)
        )

    def build_template_struct(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: lower(token)),
            lambda words: struct(
                words.alias("words"),
                zip_with(tokens, words, to_template_token).alias("template"),
            ),
        )

    return let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), build_template_struct)
