"""License wording as templates, in the markup that license lists use.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose text that may be missing;
``<<var;...>>`` stands for words that may be replaced.  Whole license texts end in
their disclaimer, which notices often leave out.
"""

_BSD_DISCLAIMER = """<<beginOptional>>THIS SOFTWARE IS PROVIDED BY <<var;name="holders">> "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name="holders">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.<<endOptional>>
"""

TEMPLATES = {
    "mit-text": """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="software">>
<<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
<<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holders">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.<<endOptional>>
""",
    "isc-text": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
<<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="author">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="author">> BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.<<endOptional>>
""",
    "bsd-text": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
<<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="organisation">> nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.<<endOptional>>
""" + _BSD_DISCLAIMER,
    "apache-2-notice": """
Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License"); you may not use this file except in
compliance with the License.<<endOptional>>
""",
    "gpl-3-notice": """
licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>> as published
by the Free Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version 3
""",
    "gpl-notice": """
you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
Software Foundation; either version <<var;name="version">> of the License, or (at your option) any later version.
""",
    "mit-notice": """
under the <<beginOptional>>terms of the<<endOptional>> MIT license
""",
    "cc-notice": """
Licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> <<beginOptional>>Creative
Commons<<endOptional>> CC BY<<beginOptional>>-NC<<endOptional>><<beginOptional>>-SA<<endOptional>><<beginOptional>>-ND<<endOptional>> 4.0
""",
}
