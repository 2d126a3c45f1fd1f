"""Sample source files for four fictional countries, small enough to verify every result by hand.

Borea is missing 2017, so a five-row lag is not a five-year lag. Dorna has no population for its
last year, so its latest consumption and population years differ. Cedra appears under two names
and has two rows for one (country, year, attribute) key.
"""

from pathlib import Path

from marketpanel.sources.exports import OBSERVATIONS

CONSUMPTION = {
    "Cote d'Alba": {2015: 100, 2016: 120, 2017: 140, 2018: 160, 2019: 180, 2020: 200},
    '"Borea, South"': {2014: 10, 2015: 200, 2016: 220, 2018: 260, 2019: 280, 2020: 320},
    "Cedra (North)": {2015: 80},
    "Cedra": {2020: 60},
    "Dorna": {2020: 50, 2021: 400},
    "Trade Bloc": {2020: 9000},
}

FILES = {
    "observations": [
        ",".join(OBSERVATIONS.columns.values()),
        *(
            f"XX,{name},{year},Domestic Consumption,1000 60 KG BAGS,{value}"
            for name, series in CONSUMPTION.items()
            for year, value in series.items()
        ),
        "AA,Cote d'Alba,2020,Production,1000 60 KG BAGS,",
        "CC,Cedra,2020,Domestic Consumption,1000 60 KG BAGS,40",
        "CC,Cedra,2020,Production,1000 60 KG BAGS,500",
        "CC,Cedra,2020,Arabica Production,1000 60 KG BAGS,300",
    ],
    "codes": [
        "ISO2 CODE;ISO3 CODE;LABEL EN;geo_shape",
        'AA;AAA;Côte d\'Alba;"{""coordinates"": [[1,2];[3,4]]}"',
        "NA;BBB;Borea, Republic of;",
        "CC;CCC;Cedra;",
        ";DDD;Dorna;",
        "EE;EEE;Elmar;",
    ],
    "overrides": [
        "source_name,iso3,action,note",
        '"Borea, South",BBB,map,"label is ""Borea, Republic of"""',
        "Cedra (North),CCC,map,historical alias",
        "Dorna,EEE,map,never applied because the label decides first",
        "Trade Bloc,,exclude,aggregate",
    ],
    "population": [
        '"Data Source","Invented",',
        "",
        '"Last Updated","2022-01-01",',
        "",
        "Country Name,Country Code,2015,2020,2021,",
        "Alba,AAA,20000000,20000000,,",
        "Borea,BBB,40000000,48000000,,",
        "Cedra,CCC,30000000,30000000,,",
        "Dorna,DDD,,5000000,,",
        "Elmar,EEE,1000000,1000000,,",
        "World,WLD,91000000,104000000,,",
    ],
}


def write_delivery(output_dir: Path, **replacements: list[str] | None) -> str:
    """Write the source CSVs. Each keyword replaces that source's lines; None omits its file."""
    output_dir.mkdir(exist_ok=True)
    for source, lines in (FILES | replacements).items():
        if lines is not None:
            (output_dir / f"{source}.csv").write_text("\n".join(lines) + "\n", "utf-8")
    return str(output_dir)
