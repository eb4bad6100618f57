"""Pages with lists of choices; the pages are made up for the tests."""

import pytest

from forgepulse.llm import page_text

ARTICLE = "<article><p>The first paragraph of the article.<p>The second one.</article>"


@pytest.mark.parametrize("choices", [
    "<select><option>English<option>German</select>",
    "<datalist id=a><option value=b>English<option>German</datalist>",
    "<select><optgroup label=a><option>English<option selected>German</select>"])
def test_article_after_choices_without_end_tags(choices):
    text, = page_text.default_model().main_texts([f"<nav>{choices}</nav>{ARTICLE}"])
    assert text == "The first paragraph of the article.\n\nThe second one."
