-- Expression: the tokens of the text t, separated by any Unicode white space.
regexp_extract_all(t, '[^\t-\r\x{85}\p{Z}]+')
