"""File sources: JSON trees and globs, headered and headerless CSV, gzip
parts, zipped CSV, column-oriented JSON, tagged file sets and templated
staging paths."""
