import pytest

from marquee.functions.stemmer import stem

# Published Porter2 input/output pairs.
PAIRS = """
consign consign consigned consign consigning consign consignment consign
consist consist consisted consist consistency consist consistent consist
consistently consist consisting consist consists consist consolation consol
consolatory consolatori console consol consolidate consolid consolingly consol
conspicuous conspicu conspiracy conspiraci conspirator conspir constable constabl
constancy constanc knackeries knackeri kneaded knead kneeling kneel knees knee
knightly knight knitting knit knives knive knocker knocker knocking knock
sailors sailor running run moving move slow-moving slow-mov cats cat
generously generous skies sky dying die news news cries cri ties tie gas gas
this this gaps gap kiwis kiwi cry cri by by say say hopping hop hoping hope
proceeding proceed exceedingly exceed agreed agre
""".split()


@pytest.mark.parametrize("word,expected", list(zip(PAIRS[::2], PAIRS[1::2])))
def test_porter2(word, expected):
    assert stem(word) == expected


def test_short_words_unchanged():
    assert stem("is") == "is"
    assert stem("a") == "a"
