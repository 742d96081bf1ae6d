"""Common stop words, used to distinguish prose from menus and word lists."""

from __future__ import annotations

_BY_LANGUAGE = {
    "English": "a about after all also an and are as at be been but by can for from had has have he"
    " her his i if in into is it its more not of on one or our she so than that the their there"
    " they this to was we were what when which who will with would you",
    "French": "à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur"
    " mais ne nous on ou par pas plus pour que qui sa se ses son sont sur un une vous",
    "German": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen"
    " einer er es für hat ich im in ist mit nach nicht oder sich sie sind und von war wie wird zu",
    "Spanish": "a al como con de del el en es esta este la las le lo los más no o para pero por que"
    " se sin son su sus un una y",
    "Italian": "al alla che con da dei del della di e è gli il in la le nel non per si sono un una",
    "Portuguese": "ao as com da das de do dos e é em mais na não no os para por que se um uma",
    "Dutch": "aan dat de die een en het in is met niet om ook op te van voor zijn",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
