-- Expression: t with number words as bare digits.
(t).replace('FIRST', '1').replace('SECOND', '2').replace('THIRD', '3').replace('FOUR', '4')
    .replace('FIFTH', '5').replace('SIX', '6').replace('SEVEN', '7').replace('EIGHTH', '8')
    .replace('NINTH', '9')
