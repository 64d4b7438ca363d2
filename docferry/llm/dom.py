"""A lenient HTML parser that builds a DOM tree in linear time without recursion."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable

# Tags grouped by their role in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
FORMATTING = frozenset(
    "abbr b big br cite code em font i mark q s small span strong sub sup time tt u wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (open elements it implicitly closes, scope boundaries that prevent closing them).
_IMPLIED_ENDS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
          | !(?=--) .*? (?: --!?> | \Z )
          | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element whose children are elements and text nodes."""

    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        attr_pairs = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        self.attributes = {
            name.lower(): value.strip("\"'") for name, value in attr_pairs
        }
        self.parent = parent
        self.children: list[Element | str] = []


def parse[Node: Element](page: str, node_type: type[Node] = Element) -> list[Node]:
    """Parse an HTML page and return its elements in document order, starting with the body.

    Character references are decoded. Comments, scripts, styles and the title are dropped. Missing
    end tags are inferred much as browsers infer them, and unmatched end tags are ignored.
    """
    builder, position = _TreeBuilder(node_type), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        (closing, tag, attributes), position = match.groups(), match.end()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).end()
    builder.add_text(page[position:])
    return builder.elements


class _TreeBuilder:
    def __init__(self, node_type: type[Element]):
        self.elements = [node_type("body", "", None)]
        self._node_type = node_type
        self._open = [*self.elements]
        self._depths = defaultdict(list)
        self._block_depths = [0]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_ENDS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in BLOCKS and self._depths["p"]:
            self._close_from(self._depths["p"][-1])
        element = self._node_type(tag, attributes, self._open[-1])
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag in _VOID or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        self._depths[tag].append(len(self._open))
        if tag in BLOCKS:
            self._block_depths.append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if not depth:
            if tag in ("p", "br"):
                self.start("br", "")
        elif tag not in FORMATTING or depth > self._block_depths[-1]:
            self._close_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCKS:
                self._block_depths.pop()
