"""Stop words for the languages the operators support."""

STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dem den der des die ein eine einen er es für
        hat ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu
        zum""",
    "en": """a about all an and are as at be been but by can for from had has have he her his i
        if in is it its not of on or our she so that the their there they this to was we were
        when which who will with would you""",
    "es": """al como con de del el en es esta este fue ha la las le lo los más no o para pero
        por que se si sin sobre son su sus un una y""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on
        ou par pas plus pour que qui sa se son sont sur un une vous""",
}
STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
