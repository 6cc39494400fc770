"""Extraction profiles: named selectors for one type of shop. A new shop needs only a new profile, not a new job."""

import json
import re
from collections.abc import Mapping
from hashlib import sha256

from pricelens.functions.places import InvalidSelectorError, Selector, Step

Profile = Mapping[str, Selector]

# A page that matches this selector is a failed-login response and is not usable.
LOGIN_NOTICE = "login_notice"


def _value_cell_path(label: str) -> tuple[Step, ...]:
    """Return the path to the second cell of the table row that has a cell with the given label."""
    return Step("tr", having=Step("td", text=label)), Step("td", position=2)


# Selectors for the shop's own storefronts.
SHOP_PROFILE: Profile = {
    LOGIN_NOTICE: Selector((Step("span", text="Login failed"),), "exists"),
    "all_links": Selector((Step("a"),), "targets"),
    "category_links": Selector(
        (
            Step("div", {"id": "ProductCategories"}),
            Step("table", anywhere=True),
            Step("tr", position=2),
            Step("td"),
            Step("ul"),
            Step("li"),
            Step("div"),
            Step("a"),
        ),
        "anchors",
    ),
    "sub_category_links": Selector(
        (
            Step("table", {"class": "BrowseContent"}),
            Step("tr", anywhere=True),
            Step("td", position=2),
            Step("a"),
        ),
        "anchors",
    ),
    "last_page_href": Selector(
        (Step("div", {"class": "Border"}), Step("a", text="Last", anywhere=True)),
        "@href",
    ),
    "product_links": Selector(
        (Step("*", {"class": "ProductHeader"}), Step("a")), "anchors"
    ),
    "msrp_price": Selector(
        (*_value_cell_path("MSRP Price:"), Step("span")), strip=True
    ),
    "our_price": Selector((*_value_cell_path("Our Price:"), Step("span")), strip=True),
    "your_price": Selector(_value_cell_path("Your Price:"), strip=True),
    "stock_status": Selector((Step("td", text="In Stock"),), strip=True),
}

# Selectors for competitors' search, item and lookup pages.
_RESULTS_STEP = Step("div", {"id": "productholder"})
_VARIANT_STEP = Step("*", {"id": "variant-info-wrap"})
RIVAL_PROFILE: Profile = {
    "tag_price": Selector((Step("span", class_word="price"),), "all_text"),
    "lookup_price": Selector(
        (Step("*", {"id": "price-template--100__main"}), Step("span"))
    ),
    "result_list": Selector((_RESULTS_STEP,), "exists"),
    "result_links": Selector(
        (_RESULTS_STEP, Step("ul"), Step("li"), Step("div", position=1), Step("a")),
        "targets",
    ),
    "shown_counter": Selector((Step("span", {"id": "LastIndex"}),)),
    "total_counter": Selector((Step("span", {"id": "MaxResultsCount"}),)),
    "part_no": Selector(
        (_VARIANT_STEP, Step("div"), Step("h5"), Step("span", position=2))
    ),
    "sku_id": Selector(
        (_VARIANT_STEP, Step("div"), Step("h5"), Step("span", position=4))
    ),
    "item_title": Selector(
        (Step("div", {"id": "maincontent"}), Step("main"), Step("div"), Step("h1"))
    ),
    "item_price": Selector(
        (
            _VARIANT_STEP,
            Step("div", position=1),
            Step("div"),
            Step("div", position=2),
            Step("div"),
        )
    ),
}


class InvalidProfileError(ValueError):
    """Raised when a profile is malformed or is missing a selector that a job requires."""


def profile_digest(profile: Profile) -> str:
    """Return a short hash of the profile that changes whenever any selector changes."""
    return sha256(repr(sorted(profile.items())).encode()).hexdigest()[:16]


def parse_profile(text: str) -> Profile:
    """Parse a profile from JSON, with the attributes of :class:`Selector` and :class:`Step` as keys::

    {"tag_price": {"path": [{"tag": "b", "class_word": "amount"}], "read": "all_text"}}
    """
    try:
        selector_specs = json.loads(text)
    except json.JSONDecodeError as error:
        raise InvalidProfileError(f"the profile is not JSON: {error}") from error
    if not isinstance(selector_specs, dict) or not selector_specs:
        raise InvalidProfileError("a profile maps at least one field name to its place")
    return {name: _parse_selector(name, spec) for name, spec in selector_specs.items()}


def _parse_selector(name: str, spec: dict) -> Selector:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise InvalidProfileError(
            f"field name {name!r} is not made of lower-case letters, digits and underscores"
        )
    try:
        return Selector(
            **{**spec, "path": tuple(_parse_step(step) for step in spec["path"])}
        )
    except (InvalidSelectorError, KeyError, TypeError) as error:
        raise InvalidProfileError(f"the place of {name} is invalid: {error}") from error


def _parse_step(step: dict) -> Step:
    having = {"having": _parse_step(step["having"])} if "having" in step else {}
    return Step(**{**step, **having})
