"""Text corpus preprocessing for language model training.

The operators take DataFrames, and ``queries`` applies them to a directory of tables. All operators
process text without truncation and return empty output for empty input. Each documents how it
handles nulls, ties, duplicate rows and extra columns. Nothing else in the library depends on this
package.
"""
