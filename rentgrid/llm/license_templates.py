"""Templates of license texts and notices.

In a template, ``<<optional>> ... <<end>>`` encloses words that may be absent and
``<<any N>>`` stands for up to N words of any wording. All other words are mandatory.
"""

TEMPLATES = {
    "mit": (
        """<<optional>> licensed <<end>> under the <<optional>> terms of the <<end>> mit license""",
        """permission is hereby granted free of charge to any person obtaining a copy of this
        software and associated documentation files the software to deal in the software without
        restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the
        software is furnished to do so subject to the following conditions the above copyright notice
        and this permission notice <<optional>> including the next paragraph <<end>> shall be included
        in all copies or substantial portions of the software the software is provided as is without
        warranty of any kind express or implied including but not limited to the warranties of
        merchantability fitness for a particular purpose and noninfringement in no event shall <<any 20>>
        be liable for any claim damages or other liability whether in an action of contract tort or
        otherwise arising from out of or in connection with the software or the use or other dealings in
        the software""",
    ),
    "apache-2": (
        """apache license <<optional>> as of january 2004 <<end>> version 2""",
        """licensed under the apache license 2 0""",
        """licensed under the apache license version 2 0 the license you may not use this file except in
        compliance with the license you may obtain a copy of the license at <<any 9>> unless required by
        applicable law or agreed to in writing software distributed under the license is distributed on an
        as is basis without warranties or conditions of any kind either express or implied see the license
        for the specific language governing permissions and limitations under the license""",
    ),
    "cc-by-nc": (
        """cc by nc""",
        """creative commons attribution noncommercial <<any 1>> 4 0 international <<optional>> public <<end>>
        license""",
    ),
    "gpl": (
        """gnu general public license <<optional>> as published by the free software foundation <<end>>
        <<optional>> either <<end>> version 2""",
        """gnu general public license <<optional>> as published by the free software foundation <<end>>
        <<optional>> either <<end>> version 3""",
    ),
    "isc": (
        """permission to use copy modify and <<optional>> or <<end>> distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies the software is provided as is and <<any 20>> disclaims all warranties
        with regard to this software including all implied warranties of merchantability and fitness in no
        event shall <<any 20>> be liable for any special direct indirect or consequential damages or any
        damages whatsoever resulting from loss of use data or profits whether in an action of contract
        negligence or other tortious action arising out of or in connection with the use or performance of
        this software""",
    ),
    "bsd": (
        """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met <<any 3>> redistributions of source code must retain the
        above copyright notice this list of conditions and the following disclaimer <<any 3>> redistributions
        in binary form must reproduce the above copyright notice this list of conditions and the following
        disclaimer in the documentation and or other materials provided with the distribution
        <<optional>> <<any 3>> all advertising materials mentioning features or use of this software must
        display the following acknowledgement this product includes software developed by <<any 20>> <<end>>
        <<optional>> <<any 3>> neither the name <<any 20>> nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission <<end>>
        <<optional>> <<any 3>> the name of the author may not be used to endorse or promote products derived
        from this software without specific prior written permission <<end>>
        this software is provided by <<any 20>> as is and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are
        disclaimed in no event shall <<any 20>> be liable for any direct indirect incidental special exemplary
        or consequential damages including but not limited to procurement of substitute goods or services loss
        of use data or profits or business interruption however caused and on any theory of liability whether
        in contract strict liability or tort including negligence or otherwise arising in any way out of the
        use of this software even if advised of the possibility of such damage""",
    ),
}
