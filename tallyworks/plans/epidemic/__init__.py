"""Cases, deaths and vaccinations by location and report date.

Rows with a null continent are aggregates published by the source (continents, income bands, the world). They share
tables with the country rows, so totals exclude them to avoid double counting. Names are matched exactly, and
death and dose counts are stored as strings in the source data.
"""
