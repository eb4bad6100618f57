"""Licence notices wrapped over several lines, as licence files and source headers have them."""

import textwrap

import pyarrow as pa
import pytest

from forgepulse.llm import license_scan

MIT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
       'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
       'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
       'to permit persons to whom the Software is furnished to do so, subject to the following conditions:')
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:")
APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
          'with the License. You may obtain a copy of the License at')
GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
       "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
       "later version.")


@pytest.mark.parametrize("width", [60, 78])
@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("family,notice", [("MIT", MIT), ("BSD", BSD), ("Apache-2.0", APACHE), ("GPL", GPL)])
def test_wrapped_notices_are_found(family, notice, mark, width):
    lines = ["Copyright 2020 Some Author", "", *textwrap.wrap(notice, width), "", "The next paragraph", "is about apples."]
    text = "\n".join(mark + line for line in lines)
    notices, = license_scan.find_notices(pa.array([text]), license_scan.default_model())
    assert {n["family"] for n in notices} == {family}


def test_wrapped_prose_has_no_notice():
    text = "She lost her driving license at\nMIT, where the software group\nwas free to use the public rooms."
    assert license_scan.find_notices(pa.array([text, "a\n\nb"]), license_scan.default_model()) == [[], []]
