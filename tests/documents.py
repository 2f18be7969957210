"""Builders for synthetic position pages and put/call ratio payloads used in tests."""

PRODUCTS = [("小型測試期貨", "mtx"), ("微型測試期貨", "imtx"), ("甲&乙期貨", "ab")]
MINI_NAME = PRODUCTS[0][0]
MICRO_NAME = PRODUCTS[1][0]
ROLES = ("自營商", "投信", "外資")


def value_cell(text):
    return f'<td align="right" nowrap><font>{text}</font></td>'


def label_cell(name):
    return f'<td class="left_tit" rowspan="3"><div align="center">{name}</div></td>'


def data_row(net, role="", name=None, before=12, after=2):
    """Build a row with distinct filler values, so reading the wrong cell is detectable."""
    cells = [
        *range(101, 101 + before),
        *([] if net is None else [net]),
        *range(201, 201 + after),
    ]
    label = "" if name is None else label_cell(name)
    return f'<tr class="12bk">{label}<td>{role}</td>{"".join(map(value_cell, cells))}</tr>\n'


def block(name=MINI_NAME, nets=("-1,200", "0", "-3,450"), **layout):
    return "".join(
        data_row(net, role, name if role == ROLES[0] else None, **layout)
        for net, role in zip(nets, ROLES)
    )


def page(*blocks, dated="日期2025/04/18"):
    rows = "".join(blocks)
    return f"<html><body><p>{dated}</p><table><tr><th>商品</th></tr>\n{rows}</table></body></html>"


def ratio_cells(day="2025/04/18", put_volume="120000", pc_oi_ratio="90.00"):
    return [day, put_volume, "100000", "120.00", "90000", "100000", pc_oi_ratio]


def delimited(*rows, separator=","):
    return "標題\n日期,a,b,c,d,e,f\n" + "".join(
        separator.join(row) + "\n" for row in rows
    )


def table_row(cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def html_table(*rows):
    return (
        "<table>"
        + table_row("abcdefg", "th")
        + "".join(map(table_row, rows))
        + "</table>"
    )
