"""HTML parsing and field extraction for the reference implementations."""

import re
from functools import cache, cached_property
from html.parser import HTMLParser
from urllib.parse import unquote

VOID_TAGS = {"br", "img", "meta", "input", "hr", "link"}


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def children(self, tag="*"):
        return [
            node
            for node in self.content
            if isinstance(node, Element) and tag in ("*", node.tag)
        ]

    def find(self, tag="*", **attributes):
        matches = []
        for child in self.children():
            if tag in ("*", child.tag) and all(
                child.attributes.get(k.rstrip("_")) == v for k, v in attributes.items()
            ):
                matches.append(child)
            matches += child.find(tag, **attributes)
        return matches

    @property
    def own_text(self):
        return next((node for node in self.content if isinstance(node, str)), None)

    @property
    def all_text(self):
        return "".join(
            node if isinstance(node, str) else node.all_text
            for node in self.content
            if node is not None
        )

    def says(self, text):
        return text in (self.own_text or "")


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("document")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open = self.open.content[-1]

    def handle_startendtag(self, tag, attrs):
        self.open.content.append(Element(tag, attrs, self.open))

    def handle_endtag(self, tag):
        self.open = self.open.parent or self.root

    def handle_comment(self, data):
        self.open.content.append(None)

    def handle_data(self, data):
        content = self.open.content
        if self.open.tag in ("script", "style"):
            return
        if content and isinstance(content[-1], str):
            content[-1] += data
        else:
            content.append(data)


def follow_child_path(elements, *steps):
    """Return the elements reached by XPath-style child steps, each a tag or a ``(tag, 1-based position)`` pair."""
    for step in steps:
        tag, child_slice = (
            (step, slice(None))
            if isinstance(step, str)
            else (step[0], slice(step[1] - 1, step[1]))
        )
        elements = [
            child
            for element in elements
            for child in element.children(tag)[child_slice]
        ]
    return elements


def first_text(elements):
    return next(
        (element.own_text for element in elements if element.own_text is not None), None
    )


def stripped(text):
    return text and text.strip()


def amount(text):
    try:
        return float(re.sub("[^0-9.]", "", text or ""))
    except ValueError:
        return None


def host(url):
    return re.split("[/?#]", url.partition("://")[2])[0]


def product_number(url):
    query_params = url.partition("#")[0].partition("?")[2].split("&")
    value = next(
        (param[3:] for param in query_params if param.startswith("pn=") and param[3:]),
        "",
    )
    return unquote(unquote(value.replace("+", " ")))


def resolve_href(url, href):
    if not href or href.startswith("#"):
        return None
    if re.match("[A-Za-z]+:", href):
        return href
    if href.startswith("/"):
        return url.partition("://")[0] + "://" + host(url) + href
    path = re.split("[?#]", url)[0]
    return path[: path.rfind("/") + 1] + href


class Page:
    def __init__(self, url, html):
        self.url, self.root = url, TreeBuilder(html).root

    def links(self, anchors):
        ordered_anchors = [
            anchor for anchor in self.root.find("a") if anchor in anchors
        ]
        links = [
            (
                anchor.all_text.strip(),
                resolve_href(self.url, anchor.attributes.get("href")),
            )
            for anchor in ordered_anchors
        ]
        return [link for link in links if link[1] is not None]

    @cached_property
    def login_failed(self):
        return any(span.says("Login failed") for span in self.root.find("span"))

    @cached_property
    def targets(self):
        return {url for _, url in self.links(self.root.find("a"))}

    @cached_property
    def category_links(self):
        tables = [
            table
            for div in self.root.find("div", id="ProductCategories")
            for table in div.find("table")
        ]
        return self.links(
            follow_child_path(tables, ("tr", 2), "td", "ul", "li", "div", "a")
        )

    @cached_property
    def sub_category_links(self):
        rows = [
            row
            for table in self.root.find("table", class_="BrowseContent")
            for row in table.find("tr")
        ]
        return self.links(follow_child_path(rows, ("td", 2), "a"))

    @cached_property
    def page_count(self):
        anchors = [
            a
            for div in self.root.find("div", class_="Border")
            for a in div.find("a")
            if a.says("Last")
        ]
        href = next(
            (a.attributes["href"] for a in anchors if "href" in a.attributes), ""
        )
        page_match = re.search("page=([0-9]+)", href)
        return int(page_match[1]) if page_match else 1

    @cached_property
    def product_links(self):
        return self.links(
            follow_child_path(self.root.find(class_="ProductHeader"), "a")
        )

    @cached_property
    def product_fields(self):
        cells = self.root.find("td")

        def extract_field(label, *steps):
            return first_text(
                follow_child_path(
                    [cell.parent for cell in cells if cell.says(label)],
                    ("td", 2),
                    *steps
                )
            )

        prices = (
            extract_field("MSRP Price:", "span"),
            extract_field("Our Price:", "span"),
            extract_field("Your Price:"),
        )
        return tuple(
            map(
                stripped,
                (*prices, first_text(cell for cell in cells if cell.says("In Stock"))),
            )
        )

    @cached_property
    def result_lists(self):
        return self.root.find("div", id="productholder")

    @cached_property
    def result_links(self):
        return self.links(
            follow_child_path(self.result_lists, "ul", "li", ("div", 1), "a")
        )

    @cached_property
    def fields(self):
        find = self.root.find
        tag_prices = [
            span.all_text
            for span in find("span")
            if "price" in span.attributes.get("class", "").split()
        ]
        variant = find(id="variant-info-wrap")
        return {
            "tag_price": tag_prices[0] if tag_prices else None,
            "lookup_price": first_text(
                follow_child_path(find(id="price-template--100__main"), "span")
            ),
            "item_title": first_text(
                follow_child_path(find("div", id="maincontent"), "main", "div", "h1")
            ),
            "item_price": first_text(
                follow_child_path(variant, ("div", 1), "div", ("div", 2), "div")
            ),
            "part_no": first_text(follow_child_path(variant, "div", "h5", ("span", 2))),
            "sku_id": first_text(follow_child_path(variant, "div", "h5", ("span", 4))),
            "shown_counter": first_text(find("span", id="LastIndex")),
            "total_counter": first_text(find("span", id="MaxResultsCount")),
        }

    def __getitem__(self, field):
        return self.fields[field]

    @property
    def identifiers(self):
        return self["part_no"], self["sku_id"]

    @property
    def price(self):
        texts = self["lookup_price"], self["item_price"], self["tag_price"]
        return amount(next((text for text in texts if text is not None), None))


parse = cache(Page)
