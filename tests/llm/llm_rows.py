"""Odd rows that the tests of this folder share."""

# Texts made up for these tests: nulls, blanks, repeats, other scripts and one very long line.
LONG = " ".join(f"word{i % 700}" for i in range(9000))
ROWS = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today"), (2, "the quick  brown fox jumps over the lazy dog near the old river bank today"),
        (3, None), (4, ""), (5, " \n\t"), (6, LONG), (7, LONG), (None, "No id here"), (8, "Ünï cödé — 日本語 🤖"),
        (9, "Released under the MIT License. Also the GNU General Public License"), (9, "Released under the MIT License. Also the GNU General Public License"),
        (10, "one\nLicensed under CC BY-NC 4.0.\none"), (11, "The quick\nbrown fox jumps over the lazy dog near the old river bank today"), (12, "a")]
