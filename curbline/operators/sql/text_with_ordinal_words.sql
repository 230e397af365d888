-- Expression: t with number words as ordinals.
(t).replace('FIRST', '1ST').replace('SECOND', '2ND').replace('THIRD', '3RD').replace('FOUR', '4')
    .replace('FIFTH', '5TH').replace('SIX', '6').replace('SEVEN', '7').replace('EIGHTH', '8TH')
    .replace('NINTH', '9TH')
