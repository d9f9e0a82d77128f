"""Air sensors and the health survey: daily monitor readings become monthly
county weather; the wide person file becomes a long condition fact; both
load into one keyed schema and feed exposure reports."""
